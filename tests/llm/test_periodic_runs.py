"""Periodic runs against a search of every period at every place, on made-up words."""

from __future__ import annotations

import random

from basketlens.llm.periodic_runs import find_periodic_runs
from basketlens.llm.queries import periodic_run_report


def every_run(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            unit = words[start : start + q]
            smallest = not any(q % r == 0 and unit == unit[:r] * (q // r) for r in range(1, q))
            if stop - start + q >= max(6, 4 * q) and smallest:
                found.append((start, stop - start + q, q))
            start = max(stop, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(draw):
    words = []
    while draw.random() < 0.85:
        if draw.random() < 0.5 or not words:
            words += draw.choices(draw.choice(["ab", "abcdefgh"]), k=draw.randrange(30))
        else:
            unit = words[-draw.randrange(1, min(len(words), 40) + 1) :]
            words += (unit * 6)[: draw.randrange(6 * len(unit))]
    return " ".join(words)


def test_runs_equal_a_full_search(spark):
    draw = random.Random(3)
    texts = [None, "", " \t", "a " * 5, "a " * 6, "x\x85y " * 9, *(made_up_text(draw) for _ in range(150))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "b c " * 4, "x"), (4, "a " * 6, "clash")]
    got = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[row.doc_id] or "").encode().split() if row.doc_id is not None else [b"b", b"c"] * 4
        runs = every_run(words)
        assert [tuple(r) for r in row.runs] == runs
        repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in repeated)


def test_report_names_the_run_that_repeats_most(spark):
    docs = spark.createDataFrame([(1, "a b c d " * 4 + "x " * 6 + "y z " * 6), (2, "no run")], "doc_id long, text string")
    first, second = (tuple(r)[:6] for r in periodic_run_report(docs).orderBy("doc_id").collect())
    assert first == (1, 3, 16, 6, 1, 6000) and second == (2, 0, None, None, None, None)
    assert periodic_run_report(docs.limit(0)).count() == 0
