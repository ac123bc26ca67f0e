"""Scores of the word-pair model against counts kept in dictionaries, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketlens.llm import language_model
from basketlens.llm.language_model import END, good_turing, score_texts


class CountedModel:
    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in t)
        self.after = defaultdict(Counter)
        for t in texts:
            for first, word in zip([END, *t], t):
                self.after[first][word] += 1
        pairs = Counter(c for follow in self.after.values() for c in follow.values())
        self.shares = [good_turing([n[r] for r in range(1, 7)]) for n in (Counter(self.words.values()), pairs)]

    def kept(self, count, pair):
        return count * self.shares[pair][min(count, 6)]

    def word(self, w):
        total, kept = sum(self.words.values()), sum(self.kept(c, 0) for c in self.words.values())
        total += all(c > 5 for c in self.words.values())
        return self.kept(self.words[w], 0) / total if self.words[w] else 1 - kept / total

    def follows(self, first, w):
        follow = self.after.get(first)
        if not follow:
            return self.word(w)
        total = sum(follow.values()) + all(c > 5 for c in follow.values())
        if w in follow:
            return self.kept(follow[w], 1) / total
        left = 1 - sum(self.kept(c, 1) for c in follow.values()) / total
        return left / (1 - sum(map(self.word, follow))) * self.word(w)


@pytest.mark.parametrize("vocabulary", [200, 3])
def test_scores_equal_those_of_a_counted_model(spark, monkeypatch, vocabulary):
    # Small batches and buckets, so that counts come from many of them.
    monkeypatch.setattr(language_model, "BATCH_TOKENS", 1000)
    monkeypatch.setattr(language_model, "BUCKET_KEYS", 500)
    draw = random.Random(vocabulary)
    texts = [" ".join(f"w{int(vocabulary * draw.random() ** 3)}" for _ in range(draw.randrange(40))) for _ in range(300)]
    texts += [None, "", " \n", "W1 w1 unseen Ébène", *texts[:4]]
    rows = [(i, t, i % 5 != 1, "clash") for i, t in enumerate(texts)]
    tokens = [[*(t or "").encode().lower().split(), END] for t in texts]
    model = CountedModel([t for t, row in zip(tokens, rows) if row[2]])
    for first in [END, b"w1", b"unseen"]:
        assert sum(model.follows(first, w) for w in [*model.words, b"never"]) == pytest.approx(1)
    table = spark.createDataFrame(rows, "doc_id long, text string, training boolean, score string")
    got = {r.doc_id: r for r in score_texts(table, F.col("training")).collect()}
    total = sum(model.words.values())
    for i, t in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(model.words[w] > 0 for w in t), total)
        base = sum(math.log10((model.words[w] + 0.5) / (total + 0.5 * (len(model.words) + 1))) for w in t)
        score = sum(math.log10(model.follows(first, w)) for first, w in zip([END, *t], t))
        assert (got[i].base_score, got[i].score) == (pytest.approx(base), pytest.approx(score))


def test_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    got = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.score) for r in got) == [("1", 3, 0, 0), ("1", 3, 0, 0), ("None", 1, 0, 0)]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
