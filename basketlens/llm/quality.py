"""Document quality from a byte-level convolutional network in numpy.

Learned filters slide over overlapping 16-byte chunks of the whole text in
steps of eight bytes.  The strongest response of each filter anywhere in the
text is kept, and a logistic layer combines them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.labelled import in_fold, training_sample

STEP = 8
#: Long texts pass through in segments of this many bytes.
SEGMENT = 1 << 18


def byte_codes() -> np.ndarray:
    """Inputs per byte: its bits, and whether it is lower case, upper case, a digit, white space, a sign or beyond ASCII."""
    b = np.arange(256)
    lower, upper, digit = (b >= 97) & (b <= 122), (b >= 65) & (b <= 90), (b >= 48) & (b <= 57)
    space, high = (b <= 32) & (b > 0), b >= 128
    sign = ~(lower | upper | digit | space | high) & (b > 0)
    return np.stack([*(b >> i & 1 for i in range(8)), lower, upper, digit, space, sign, high], 1).astype(np.float32)


CODES = byte_codes()
WIDTH = STEP * CODES.shape[1]


def segments(texts: Sequence[bytes]) -> Iterator[list[tuple[int, bytes]]]:
    """Groups of (text number, segment) of about ``SEGMENT`` bytes.

    Texts are filled up to whole steps and one more.  The segments of a text
    overlap by one step, so each two neighbouring steps are together in one.
    """
    group: list[tuple[int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        filled = text + bytes(-len(text) % STEP + STEP) if text else bytes(2 * STEP)
        for at in range(0, len(filled) - STEP, SEGMENT):
            piece = filled[at : at + SEGMENT + STEP]
            group.append((i, piece))
            size += len(piece)
            if size >= SEGMENT:
                yield group
                group, size = [], 0
    if group:
        yield group


class ByteConvNet:
    """Filters over two neighbouring steps, max-pooled, then a logistic layer."""

    def __init__(self, filters: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.first = draw(0, 0.05, (WIDTH, filters)).astype(np.float32)
        self.second = draw(0, 0.05, (WIDTH, filters)).astype(np.float32)
        self.bias = np.zeros(filters, np.float32)
        self.top = draw(0, 0.1, filters).astype(np.float32)
        self.base = np.zeros(1, np.float32)

    def responses(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Response of every filter at every step, the first step of each piece, and the steps' inputs."""
        steps = CODES[np.frombuffer(b"".join(pieces), np.uint8)].reshape(-1, WIDTH)
        ends = np.cumsum([len(p) // STEP for p in pieces])
        response = steps @ self.first
        response[:-1] += (steps @ self.second)[1:]
        response[ends - 1] = -np.inf
        return response, np.r_[0, ends[:-1]], steps

    def strongest(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response per text and filter, and the inputs of the two steps that gave it."""
        best = np.full((len(texts), len(self.bias)), -np.inf, np.float32)
        inputs = np.zeros((2, *best.shape, WIDTH), np.float32)
        for group in segments(texts):
            response, starts, steps = self.responses([piece for _, piece in group])
            for (i, _), part, start in zip(group, np.split(response, starts[1:]), starts, strict=True):
                at = part.argmax(0)
                peak = part[at, np.arange(len(at))]
                better = peak > best[i]
                best[i, better] = peak[better]
                inputs[:, i, better] = steps[start + at[better]], steps[start + at[better] + 1]
        return best + self.bias, inputs

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        best = np.full((len(texts), len(self.bias)), -np.inf, np.float32)
        for group in segments(texts):
            response, starts, _ = self.responses([piece for _, piece in group])
            np.maximum.at(best, [i for i, _ in group], np.maximum.reduceat(response, starts) + self.bias)
        z = np.maximum(best, 0) @ self.top + self.base
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30)))

    def fit(self, texts: Sequence[bytes], labels: np.ndarray, passes: int = 14, batch: int = 64, rate: float = 0.01) -> None:
        """Adam steps on the logistic loss; gradients flow to the strongest chunks alone."""
        if not len(texts):
            return
        parts = [self.first, self.second, self.bias, self.top, self.base]
        mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        order, done = np.random.default_rng(1), 0
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.base[:] = np.log(share / (1 - share))
        for turn in range(passes):
            for rows in np.array_split(order.permutation(len(texts)), max(1, len(texts) // batch)):
                best, inputs = self.strongest([texts[i] for i in rows])
                hidden = np.maximum(best, 0)
                z = np.clip(hidden @ self.top + self.base, -30, 30)
                error = (1 / (1 + np.exp(-z)) - labels[rows]) / len(rows)
                back = error[:, None] * self.top * (best > 0)
                slopes = [
                    np.einsum("nf,nfw->wf", back, inputs[0]),
                    np.einsum("nf,nfw->wf", back, inputs[1]),
                    back.sum(0), hidden.T @ error, error.sum(keepdims=True),
                ]
                done += 1
                pace = rate * (1 - turn / passes)
                for p, m, s, slope in zip(parts, mean, square, slopes, strict=True):
                    m += 0.1 * (slope - m)
                    s += 0.001 * (slope**2 - s)
                    p -= (pace * m / (1 - 0.9**done) / (np.sqrt(s / (1 - 0.999**done)) + 1e-8)).astype(np.float32)


def fit_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, max_docs: int = 3000
) -> ByteConvNet:
    """Fit the network, in one task, on at most about ``max_docs`` labelled documents.

    Without any, it gives every text a score of 0.5.
    """
    sample = training_sample(docs, labels, "quality", folds, held_out, max_docs)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True)]
        if not rows:
            return
        rows.sort()
        net = ByteConvNet()
        net.fit([t.encode() for _, t, _ in rows], np.array([y for _, _, y in rows], np.float32))
        parts = [net.first, net.second, net.bias, net.top, net.base]
        yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary())], ["part"])

    rows = sample.select("doc_id", "text", F.col("label").cast("int")).repartition(1).mapInArrow(fit, "part binary")
    net = ByteConvNet()
    parts = rows.collect()
    if not parts:
        net.top[:] = 0
        return net
    for name, row in zip(("first", "second", "bias", "top", "base"), parts, strict=True):
        setattr(net, name, np.frombuffer(bytes(row["part"]), np.float32).reshape(getattr(net, name).shape))
    return net


def score_quality(docs: DataFrame, net: ByteConvNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every whole text; NULL counts as empty."""
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).cast("binary").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = net.probabilities(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], [id_col, "score"])

    return rows.mapInArrow(score, f"`{id_col}` {kind}, score double")


def quality_report(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, threshold: float = 0.7) -> DataFrame:
    """Score and decision for every document, with the fold kept from learning.

    Long texts are learned from and scored in segments.  Repeated rows are each
    scored; an empty table gives an empty report.
    """
    scored = score_quality(docs, fit_quality(docs, labels, folds, held_out))
    return scored.select(
        "doc_id", in_fold("doc_id", folds, held_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
