"""Hard negatives against a comparison of all vectors, on made-up ones."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketlens.llm.hard_negatives import hard_negatives, packed_scores


def compare_all(rows, every, positives=5, negatives=10):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, own, a in usable:
        if anchor % every:
            continue
        scores = [(-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in usable if len(a) == len(v)]
        for p, positive in sorted(s[:2] for s in scores if s[2] == own and s[1] != anchor)[:positives]:
            near = sorted(s[:2] for s in scores if s[2] != own and 30 * -p <= 100 * -s[0] <= 90 * -p)[:negatives]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.3, 1e6])
def test_equals_a_comparison_of_all_vectors(spark, spread):
    draw = np.random.default_rng(1)
    rows = [(i, int(draw.integers(4)), [float(x) for x in draw.normal(size=6) * spread]) for i in range(2500)]
    rows = [(i, label, rows[0][2] if i % 3 == 0 else v) for i, label, v in rows]  # a third are copies
    odd = [(None, 1, [1.0] * 6), (5, None, [1.0] * 6), (10, 1, None), (15, 1, []), (20, 1, [1.0, None]), (25, 1, [math.nan] * 6),
           (30, 1, [1.0, 2.0]), (40, 1, [1.0, 2.5]), (41, 2, [1.0, 1.0]), (50, 1, [math.inf] * 6)]
    rows = [r for r in rows if r[0] not in {o[0] for o in odd}] + odd
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, rows[0]]], "vec_id long, label int, embedding array<double>, id string")
    got = sorted(tuple(r) for r in hard_negatives(table, "vec_id % 10 = 0").collect())
    assert got == compare_all(rows, 10) and len(got) > 500
    assert hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


@pytest.mark.parametrize("most", [1, 200, 2**20, 2**29])
def test_packed_scores_are_exact(most):
    draw = np.random.default_rng(2)
    a, b = (draw.integers(-most, most + 1, (n, 5)).astype(float) for n in (7, 9))
    exact = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    assert packed_scores(a, b).tolist() == exact
