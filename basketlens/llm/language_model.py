"""Scores of texts under a word-pair model with Katz backoff, trained on the same table.

A pair of words seen in training gets its Good-Turing discounted share of what
followed the first word.  What the discounts leave goes to the words never seen
after it, in proportion to their own probability, so that all of them add up to
one.  The same step leads from known words to the one class of unknown words.

Texts are numbered in batches.  A batch sends every distinct word or pair once,
with its training count, to the bucket of that key and gets back the total over
all batches, so a frequent word costs each bucket one entry a batch.  Buckets
split the range of 64-bit hashes of words and pairs evenly; these hashes stand
for them everywhere.  Totals and batches are written tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import materialize, small_batches

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Tokens in a batch and keys in a bucket, about.
BATCH_TOKENS, BUCKET_KEYS = 1_500_000, 1_000_000
#: Ends every text and precedes its first word; no word holds a blank.
END = b" "
#: Rows that meet in a batch: its texts, then totals of its words, pairs and first words.
TEXTS, WORDS, PAIRS, FIRSTS = range(4)


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of ``values``, first the lowest byte of each, then the next."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _numbered(docs: DataFrame, training: Column, id_col: str, text_col: str) -> DataFrame:
    """Batches of texts: ``ids``, whether they train, their sizes and words as places in the batch's sorted ``keys``."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, tokens, count = {END: 0}, [], 0, 0
        for row in _rows(batches):
            words = row[2].lower().split()
            held.append((row[0], row[1], np.array([*(known.setdefault(w, len(known)) for w in words), 0], np.int32)))
            tokens += len(words) + 1
            if tokens >= BATCH_TOKENS:
                yield one_batch(known, held, count)
                known, held, tokens, count = {END: 0}, [], 0, count + 1
        if held:
            yield one_batch(known, held, count)

    def one_batch(known: dict[bytes, int], held: list[tuple], count: int) -> pa.RecordBatch:
        ids, trains, words = zip(*held, strict=True)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        data = [_pack(np.array(trains)), _pack(np.array([len(w) for w in words])), _pack(place[np.concatenate(words)]), _pack_keys(hashes[order])]
        columns = [[TaskContext.get().partitionId() << 32 | count], [ids], [data], [sum(map(len, words))], [len(known)]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["batch", "ids", "data", "tokens", "words"])

    rows = docs.select(id_col, training, F.coalesce(text_col, F.lit("")).cast("binary"))
    kind = rows.schema[0].dataType
    types = [pa.int64(), pa.list_(_arrow_type(rows.select(id_col))), pa.list_(pa.binary()), pa.int64(), pa.int64()]
    return rows.mapInArrow(number, f"batch long, ids array<{kind.simpleString()}>, data array<binary>, tokens long, words long")


def _arrow_type(column: DataFrame) -> pa.DataType:
    return column.limit(0).toArrow().schema[0].type


class _Batch:
    """The texts of a batch, its distinct pairs, and totals that came back."""

    def __init__(self, rows: Iterator[tuple]):
        totals: dict[int, list] = {WORDS: [], PAIRS: [], FIRSTS: []}
        for _, kind, _, ids, data in rows:
            if kind == TEXTS:
                self.ids = ids
                self.trains, self.sizes, self.words = (_unpack(d, t) for d, t in zip(data, (np.bool_, np.int64, np.int32), strict=False))
                self.keys = _unpack_keys(data[3])
            else:
                totals[kind].append([_unpack(d, np.float64) for d in data])
        self.totals = {k: [np.concatenate(c) for c in zip(*parts, strict=True)] for k, parts in totals.items()}
        end = np.searchsorted(self.keys, np.uint64(xxhash.xxh3_64_intdigest(END)))
        self.before = np.r_[np.int32(end), self.words[:-1]]
        self.counted = np.repeat(self.trains, self.sizes)

    def find_pairs(self) -> None:
        """Distinct pairs in the order of their hashes, and the pair of every token."""
        codes, pair = np.unique(self.before.astype(np.int64) * len(self.keys) + self.words, return_inverse=True)
        first, second = (codes // len(self.keys)).astype(np.int32), (codes % len(self.keys)).astype(np.int32)
        del codes
        hashes = self.keys[first] * np.uint64(0x9E3779B97F4A7C15) ^ (self.keys[second] + (self.keys[first] >> np.uint64(31)))
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        self.pair, self.pair_keys, self.first, self.second = place[pair], hashes[order], first[order], second[order]


def _by_batch(texts: DataFrame, *totals: DataFrame) -> DataFrame:
    """All rows of a batch one after the other."""
    rows = texts.select("batch", F.lit(TEXTS).alias("kind"), F.lit(0).alias("bucket"), "ids", "data")
    for kind, found in enumerate(totals, start=WORDS):
        rows = rows.union(found.select("batch", F.lit(kind), "bucket", F.lit(None), "data"))
    return rows.repartition("batch").sortWithinPartitions("batch", "kind", "bucket") if totals else rows


def _each_batch(make: Callable[[int, _Batch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``make`` for one batch after the other; none stays in memory while the next is read."""

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in groupby(_rows(batches), key=lambda r: r[0]):
            yield from make(number, _Batch(rows))

    return every


def _totals(rows: DataFrame, count: Callable[[_Batch], tuple], keys: int) -> DataFrame:
    """Totals of every key over all batches in ``rows``, sent back to the batches that have it.

    ``count`` gives the sorted keys of a batch and lists of numbers in the same
    order.  The first total of a key is negative for all batches but the first
    one.  ``tally`` counts the keys of a bucket by their first total: all above
    0, then those of 1, 2, ...; its first entry is the sum.
    """
    buckets = max(1, math.ceil(keys / BUCKET_KEYS))
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    names = ["bucket", "batch", "keys", "data"]

    def deal(number: int, batch: _Batch) -> Iterator[pa.RecordBatch]:
        keys, *values = count(batch)
        for bucket, (a, b) in enumerate(pairwise([0, *np.searchsorted(keys, edges).tolist(), len(keys)])):
            if b > a:
                row = [[bucket], [number], [_pack_keys(keys[a:b])], [[_pack(v[a:b].astype(np.float64)) for v in values]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types, strict=True)], names)

    types = [pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.binary())]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(_rows(batches), key=lambda r: r[0]):
            _, numbers, keys, values = zip(*rows, strict=True)
            keys = [_unpack_keys(k) for k in keys]
            _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            sums = [np.bincount(place, np.concatenate([_unpack(v[i], np.float64) for v in values])) for i in range(len(values[0]))]
            tally = [int(sums[0].sum()), int((sums[0] > 0).sum()), *(int((sums[0] == r).sum()) for r in range(1, DISCOUNTED + 2))]
            sums = [s[place] for s in sums]
            later = np.ones(len(place), bool)
            later[first] = False
            sums[0][later] *= -1
            ends = np.cumsum([len(k) for k in keys])
            for number, a, b in zip(numbers, [0, *ends], ends, strict=False):
                columns = [pa.array([bucket], pa.int32()), pa.array([number]), pa.array([[_pack(s[a:b]) for s in sums]]), pa.array([tally], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "batch", "data", "tally"])
                tally = [0] * len(tally)

    dealt = rows.mapInArrow(_each_batch(deal), "bucket int, batch long, keys binary, data array<binary>")
    dealt = dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket", "batch")
    return materialize(dealt.mapInArrow(total, "bucket int, batch long, data array<binary>, tally array<long>"), "key-totals")


def _tally(totals: DataFrame) -> list[int]:
    sums = totals.agg(*(F.coalesce(F.sum(F.col("tally")[i]), F.lit(0)) for i in range(DISCOUNTED + 3))).first()
    return list(sums)


def good_turing(counts: list[int]) -> np.ndarray:
    """What share of its count a key keeps that was seen 0, 1, 2, ... times; the last entry is for all above.

    ``counts`` are the numbers of keys seen 1, 2, ... times.  Where they are too
    few or too uneven for Good-Turing estimates between 0 and 1, every count
    loses the same part of one.
    """
    n = np.array([0, *counts], float)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
    if not (np.isfinite(kept) & (kept > 0) & (kept < 1)).all():
        kept = 1 - (n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5) / r
    return np.r_[0, kept, 1]


class BackoffModel:
    """Probabilities from counts; ``word_tally`` and ``pair_tally`` are those of ``_totals``."""

    def __init__(self, word_tally: list[int], pair_tally: list[int]):
        self.tokens, self.known, *counts = word_tally
        self.word_kept, self.pair_kept = good_turing(counts), good_turing(pair_tally[2:])
        r = np.arange(1, DISCOUNTED + 1)
        lost = float(np.dot(np.array(counts[:DISCOUNTED]) * r, 1 - self.word_kept[r]))
        # Without rare words one more token stands for the unknown ones.
        self.total = self.tokens + (lost == 0)
        self.unknown = (lost + self.total - self.tokens) / self.total

    def kept(self, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
        return counts * shares[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words seen ``counts`` times; all unknown words are one class."""
        return np.where(counts > 0, self.kept(counts, self.word_kept) / self.total, self.unknown)

    def follows(self, pairs: np.ndarray, words: np.ndarray, seen: np.ndarray, kept: np.ndarray, covered: np.ndarray) -> np.ndarray:
        """Probability of words seen ``words`` times after a first word, ``pairs`` times after this one.

        Of the first word: how often any word followed it, what the discounts
        keep of that, and the summed probability of the words that did.
        """
        # Where no discount leaves anything, one more token stands for the rest.
        total = seen + (kept == seen)
        left = np.where(seen > 0, (1 - kept / total) / np.where(seen > 0, 1 - covered, 1), 1)
        return np.where(pairs > 0, self.kept(pairs, self.pair_kept) / total, left * self.word(words))

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with half a token added to every count and to the unknown ones."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.known + 1))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``training`` is true.

    Words lie between ASCII white space, with A-Z in lower case; every text
    ends with one more token.  Returns ``id_col``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (words alone,
    add-half) and ``score``.  NULL and empty texts have the end token only.
    Repeated rows and rows with a NULL id each count and get a row; NULL in
    ``training`` means no.  Without training texts every token belongs to the
    unknown class and scores 0; an empty table gives no rows.  Texts count
    whole, however long; one text must fit in a task's memory.
    """
    spark = docs.sparkSession
    with small_batches(spark, 500):
        texts = materialize(_numbered(docs, F.coalesce(training, F.lit(False)), id_col, text_col), "numbered-texts")
    tokens, words = texts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def count_words(b: _Batch) -> tuple:
        return b.keys, np.bincount(b.words, b.counted, len(b.keys))

    def count_pairs(b: _Batch) -> tuple:
        b.find_pairs()
        return b.pair_keys, np.bincount(b.pair, b.counted, len(b.pair_keys))

    with small_batches(spark, 1):
        word_totals = _totals(_by_batch(texts), count_words, words)
        pair_totals = _totals(_by_batch(texts), count_pairs, tokens // 2)
        model = BackoffModel(_tally(word_totals), _tally(pair_totals))

        def sum_firsts(b: _Batch) -> tuple:
            b.find_pairs()
            # Negative totals belong to a batch before this one.
            count, word = np.maximum(b.totals[PAIRS][0], 0), model.word(np.abs(b.totals[WORDS][0]))
            values = (count, model.kept(count, model.pair_kept), np.where(count > 0, word[b.second], 0))
            return b.keys, *(np.bincount(b.first, v, len(b.keys)) for v in values)

        def score(_: int, b: _Batch) -> Iterator[pa.RecordBatch]:
            b.find_pairs()
            words, pairs = np.abs(b.totals[WORDS][0]), np.abs(b.totals[PAIRS][0])
            seen, kept, covered = (np.abs(t)[b.first] for t in b.totals[FIRSTS])
            follows = np.log10(model.follows(pairs, words[b.second], seen, kept, covered))
            starts = np.cumsum(b.sizes) - b.sizes
            known, base = (words > 0).astype(np.int64), np.log10(model.base(words))
            sums = [np.add.reduceat(x[at], starts) for x, at in ((known, b.words), (base, b.words), (follows, b.pair))]
            columns = [pa.array(b.ids, id_type), pa.array(b.sizes), pa.array(sums[0]), pa.array(np.full(len(b.sizes), model.tokens)), *map(pa.array, sums[1:])]
            yield pa.RecordBatch.from_arrays(columns, [id_col, *SCORES])

        id_type, kind = _arrow_type(docs.select(id_col)), docs.select(id_col).schema[0].dataType.simpleString()
        first_totals = _totals(_by_batch(texts, word_totals, pair_totals), sum_firsts, words)
        scores = ", ".join(f"{c} {'double' if 'score' in c else 'long'}" for c in SCORES)
        found = _by_batch(texts, word_totals, pair_totals, first_totals).mapInArrow(_each_batch(score), f"`{id_col}` {kind}, {scores}")
        return materialize(found, "text-scores")


SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
