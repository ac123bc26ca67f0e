"""Near-duplicate joins against brute force over all pairs of small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.llm import jaccard_join
from basketlens.llm.components import connected_components
from basketlens.llm.embedding_join import near_duplicate_vectors
from basketlens.llm.jaccard_join import drop_near_duplicates, near_duplicate_texts, signatures
from basketlens.llm.shingles import shingle_sets


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text, words):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def edited_texts(seed=1):
    """Made-up texts: families of edited copies, repeats and odd rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "Éa éa b", "a\x0bb c d", "x " * 3000, "x " * 2999]
    for size in (8, 30, 60, 150, 400):
        for _ in range(3):
            base = [draw.choice(vocabulary) for _ in range(size)]
            for _ in range(9):
                words = list(base)
                for _ in range(draw.randrange(0, 1 + size // 20)):
                    words[draw.randrange(size)] = draw.choice(vocabulary)
                texts.append(" ".join(words))
    draw.shuffle(texts)
    return list(enumerate(texts))


def shortened_texts():
    """Made-up texts of which others hold only a part, down to two fifths of the words."""
    draw = random.Random(4)
    texts = []
    for size in [20, 60, 150, 400] * 15:
        base = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(base), " ".join(base[: int(size * draw.uniform(0.4, 1))])]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("texts", "words", "percent"),
    [(edited_texts, 3, 90), (edited_texts, 5, 80), (shortened_texts, 3, 70), (shortened_texts, 3, 60), (shortened_texts, 3, 50)],
)
def test_text_components_equal_brute_force(spark, texts, words, percent):
    rows = texts()
    sets = {i: shingles(t, words) for i, t in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = components(sets, links)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit("clash"))
    got = {r.id: r for r in near_duplicate_texts(table, words, percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_similar_sets_share_a_signature():
    draw = random.Random(3)
    for size in [5, 10, 20, 50, 200, 1000]:
        for _ in range(40):
            base = [str(draw.random()) for _ in range(size)]
            other = [str(draw.random()) if draw.random() < 0.04 else w for w in base]
            a, b = shingle_sets([" ".join(base), " ".join(other)], 1)
            if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b)):
                assert len(np.intersect1d(signatures(a, 90), signatures(b, 90)))


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (9, "other"), (None, text), (None, None), (10, None), (11, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, 3), (False, 9), (False, 10), (False, 11), (True, 0), (True, 0)]


def test_empty_tables(spark):
    assert near_duplicate_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vector_components_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    base = draw.normal(size=(40, 8))
    rows = [(i, (base[i % 40] * draw.uniform(0.5, 2) + draw.normal(size=8) * 0.07).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0) for i in range(50)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf"), *[1.0] * 7], [None, *[1.0] * 7], [1.0, 2.0]]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, rows[0][1], None)]
    good = {i: (np.array(v) / np.linalg.norm(v), g) for i, v, g in rows if i < 500}
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.98]
    want = components([r[0] for r in rows], links)
    degree = {r[0]: sum(r[0] in pair for pair in links) for r in rows}
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (degree[i], c, c == i) for i, c in want.items()}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 1) for i in range(1, 401)}


def test_histograms_of_different_fineness_rule_out_a_pair():
    sets = [np.arange(i * 10_000, i * 10_000 + n, dtype=np.uint64) * np.uint64(2_654_435_761) for i, n in enumerate((jaccard_join.LONG - 5, jaccard_join.LONG + 5))]
    counts = []
    for s, n in zip(sets, (jaccard_join.BUCKETS, jaccard_join.FINE), strict=True):
        counts.append(np.bincount((s & np.uint64(n - 1)).astype(np.int64), minlength=n).astype(np.int8).tobytes())
    coarse = [np.bincount((s & np.uint64(jaccard_join.BUCKETS - 1)).astype(np.int64), minlength=jaccard_join.BUCKETS) for s in sets]
    apart = int(np.abs(coarse[0] - coarse[1]).sum())
    assert jaccard_join._least_apart(*counts) == apart > 0
    rows = pa.table({"task": [1, 1], "id": [1, 2], "part": [1, 2], "size": [len(s) for s in sets], "counts": counts})
    assert len(jaccard_join._near_pairs(rows, 100)) == 0


@pytest.mark.parametrize("group", [1500, 10])
def test_a_pair_with_many_common_signatures_is_found_once(spark, monkeypatch, group):
    monkeypatch.setattr(jaccard_join, "GROUP", group)
    monkeypatch.setattr(type(spark.range(1)), "distinct", lambda table: table)
    members = spark.createDataFrame([(sig, i, i % 2, 40) for sig in range(-30, 30) for i in range(40)], "sig long, id long, part long, n long")
    sketches = spark.createDataFrame([(i, 50, bytes(jaccard_join.BUCKETS)) for i in range(40)], "id long, size long, counts binary")
    # Each signature may go to another partition, where repeats of a pair are not merged.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = jaccard_join._open_pairs(members, sketches, 80, False).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, pairs)) == [(a, b) for a in range(40) for b in range(a + 1, 40) if (a + b) % 2]
