"""The byte network against plain loops, in segments of any size, and without labels."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.llm import quality
from basketlens.llm.quality import CODES, STEP, ByteConvNet, quality_report

TEXTS = [b"", b"a", b"exactly8", "längere Wörter, 12 Zahlen!".encode(), b"0123456789 abc " * 40, bytes(range(1, 200)) * 3]


def plain_probability(net: ByteConvNet, text: bytes) -> float:
    """Every chunk of two steps, one after the other."""
    text = text + bytes(-len(text) % STEP + STEP) if text else bytes(2 * STEP)
    filters = np.vstack([net.first, net.second])
    chunks = [text[at : at + 2 * STEP] for at in range(0, len(text) - STEP, STEP)]
    best = np.max([np.concatenate([CODES[b] for b in chunk]) @ filters for chunk in chunks], axis=0) + net.bias
    return float(1 / (1 + np.exp(-(np.maximum(best, 0) @ net.top + net.base[0]))))


@pytest.mark.parametrize("segment", [16, 64, 1 << 18])
def test_probabilities_equal_a_plain_loop(monkeypatch, segment):
    monkeypatch.setattr(quality, "SEGMENT", segment)
    net = ByteConvNet(filters=5, seed=3)
    net.bias[:] = 0.3
    assert net.probabilities(TEXTS) == pytest.approx([plain_probability(net, t) for t in TEXTS], abs=1e-5)


def test_learning_does_not_depend_on_the_segments(monkeypatch):
    labels = np.array([0, 1, 0, 1, 1, 0], np.float32)
    scores = []
    for segment in (64, 1 << 18):
        monkeypatch.setattr(quality, "SEGMENT", segment)
        net = ByteConvNet(filters=5, seed=3)
        net.fit(TEXTS, labels, passes=5)
        scores.append(net.probabilities(TEXTS))
    assert scores[0] == pytest.approx(scores[1], abs=1e-3)


def test_reports_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")
    assert [(r.score, r.predicted) for r in quality_report(docs, labels).collect()] == [(0.5, 0)] * 3
    assert quality_report(docs.where("doc_id > 5"), labels).count() == 0
