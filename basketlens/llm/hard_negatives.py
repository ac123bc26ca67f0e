"""Hard negatives of anchor vectors, by exact integer scores from packed products.

Scores are inner products of scaled, rounded-down components.  Components are
made non-negative by a bias, and those of several candidates are packed into
separate fields of one wide integer.  One multiplication for each component of
the anchor then scores all of them at once; the fields are wide enough that no
sum runs into its neighbour, so unpacking gives exact scores.

Anchors are dealt into blocks, all rows into chunks, and chunks into shares.
One task compares a block with the chunks of one share and passes on the best
of each anchor only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.tables import materialize, small_batches

#: Anchors in a block and rows in a chunk; chunks that one task compares with a block.
BLOCK, CHUNK, SHARE = 2000, 2048, 4
#: Searches compared with a chunk at once.
TILE = 500
#: Whole numbers that a double holds exactly have so many bits.
EXACT_BITS = 53
#: Candidates packed together where a double is too narrow.
WIDE_FIELDS = 4
NO_SCORE = np.iinfo(np.int64).min
PACKED = ["id", "label", "positive", "bound", "data"]


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered ``anchors`` and ``rows``, one row for each anchor.

    A product beyond 64 bits counts as the nearest number that fits.
    """
    low_a, low_r = anchors.min(), rows.min()
    a, r = anchors - low_a, rows - low_r
    most = a.shape[1] * int(a.max()) * int(r.max())
    bits = max(1, most.bit_length())
    fields = EXACT_BITS // bits
    if not fields or max(np.abs(anchors).max(), np.abs(rows).max()) >= 2**EXACT_BITS:
        whole = np.frompyfunc(int, 1, 1)
        fields, low_a, low_r = WIDE_FIELDS, int(low_a), int(low_r)
        a, r = whole(anchors) - low_a, whole(rows) - low_r
        bits = (a.shape[1] * int(a.max()) * int(r.max())).bit_length() + 1
    padded = np.concatenate([r, np.zeros((-len(r) % fields, r.shape[1]), r.dtype)])
    wide = sum(padded[k::fields] * 2 ** (k * bits) for k in range(fields))
    product = a @ wide.T
    if product.dtype != object:
        product = product.astype(np.int64)
    scores = np.empty((len(a), len(padded)), product.dtype)
    for k in range(fields):
        scores[:, k::fields] = (product >> (k * bits)) & (2**bits - 1)
    exact = scores[:, : len(r)] + low_r * a.sum(1)[:, None] + low_a * r.sum(1) + a.shape[1] * low_a * low_r
    return (np.clip(exact, -(2**63) + 1, 2**63 - 1) if exact.dtype == object else exact).astype(np.int64)


def _percent(percent: int, of: np.ndarray) -> np.ndarray:
    """So many percent of whole numbers, rounded down, without leaving 64 bits."""
    return of // 100 * percent + of % 100 * percent // 100


class _Best:
    """The ``most`` highest scores of every search; of equal scores those with smaller ids."""

    def __init__(self, searches: int, most: int):
        self.most = most
        self.bar = np.full(searches, NO_SCORE)
        self.search = self.score = self.id = np.zeros(0, np.int64)

    def offer(self, searches: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Take the entries that fit of ``scores``, whose rows belong to ``searches`` and columns to ``ids``."""
        if scores.shape[1] > self.most and (self.bar[searches] == NO_SCORE).any():
            own = np.partition(np.where(fits, scores, NO_SCORE), -self.most, axis=1)[:, -self.most]
            self.bar[searches] = np.maximum(self.bar[searches], own)
        row, col = np.nonzero(fits & (scores >= self.bar[searches][:, None]))
        search = np.concatenate([self.search, searches[row]])
        score, id_ = np.concatenate([self.score, scores[row, col]]), np.concatenate([self.id, ids[col]])
        order = np.lexsort((id_, -score, search))
        search, score, id_ = search[order], score[order], id_[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        last = rank == self.most - 1
        self.bar[search[last]] = score[last]
        stays = rank < self.most
        self.search, self.score, self.id = search[stays], score[stays], id_[stays]


def _packed(rows: DataFrame, scale: int, size: int | None = None) -> DataFrame:
    """Rows of a partition that follow each other with the same ``part`` and length, up to ``size``, as one row.

    Its ``data`` are the components times ``scale``, rounded down.
    """
    kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()))

    def one_row(held: list[tuple]) -> pa.RecordBatch:
        parts, *columns, vectors = zip(*held, strict=True)
        arrays = [pa.array([x], kind) for x, kind in zip((parts[0], *columns), kinds, strict=True)]
        data = pa.array([np.floor(scale * np.array(vectors, np.float64)).tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays([*arrays, data], ["part", *PACKED])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (len(held) == size or row[0] != held[0][0] or len(row[-1]) != len(held[0][-1])):
                    yield one_row(held)
                    held = []
                held.append(row)
        if held:
            yield one_row(held)

    return rows.select("part", "id", "label", "positive", "bound", "vec").mapInArrow(
        pack, "part long, id array<long>, label array<string>, positive array<long>, bound array<long>, data binary"
    )


def _search(most: int, band: tuple[int, int] | None):
    """Compare each block of anchors with the chunks that follow it.

    Without ``band``, anchors look for other rows of their label; with it, for
    rows of other labels whose score is within those percents of their bound.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list = []
        for batch in batches:
            for is_chunk, *lists, data in zip(*(batch.column(c).to_pylist() for c in ("is_chunk", *PACKED)), strict=True):
                ids, labels, positives, bounds = (np.array(x, object if k == 1 else np.int64) for k, x in enumerate(lists))
                vectors = np.frombuffer(data).reshape(len(ids), -1)
                if is_chunk and block and block[4].shape[1] == vectors.shape[1]:
                    compare(*block, ids, labels, vectors)
                elif not is_chunk:
                    yield from found(block)
                    block = [ids, labels, positives, bounds, vectors, _Best(len(ids), most)]
        yield from found(block)

    def compare(anchors, own_labels, _, bounds, own_vectors, best, ids, labels, vectors) -> None:
        for at in range(0, len(anchors), TILE):
            tile = np.arange(at, min(at + TILE, len(anchors)))
            # An anchor's searches follow each other and share its scores.
            new = np.r_[True, anchors[tile][1:] != anchors[tile][:-1]]
            scores = packed_scores(own_vectors[tile[new]], vectors)[np.cumsum(new) - 1]
            fits = own_labels[tile][:, None] == labels
            if band is None:
                fits &= anchors[tile][:, None] != ids
            else:
                low, high = -_percent(band[0], -bounds[tile]), _percent(band[1], bounds[tile])
                fits = ~fits & (scores >= low[:, None]) & (scores <= high[:, None])
            best.offer(tile, scores, fits, ids)

    def found(block: list) -> Iterator[pa.RecordBatch]:
        if block:
            anchors, _, positives, bounds, _, best = block
            columns = [anchors[best.search], positives[best.search], bounds[best.search], best.id, best.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "positive", "bound", "id", "score"])

    return search


def _best_rows(anchors: DataFrame, chunks: DataFrame, scale: int, most: int, band: tuple[int, int] | None = None) -> DataFrame:
    """anchor, positive, bound, id, score and rank of the best rows of every search in ``anchors``."""
    blocks = max(1, math.ceil(anchors.count() / BLOCK))
    shares = max(1, math.ceil(chunks.count() / SHARE))
    placed = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    packed = _packed(placed.repartition(blocks, "part").sortWithinPartitions("part", F.size("vec"), "id"), scale)
    def each(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    share = F.pmod(F.xxhash64(F.col("id")[0]), F.lit(shares))
    dealt = packed.select("part", each(shares).alias("share"), F.lit(False).alias("is_chunk"), *PACKED).union(
        chunks.select(each(blocks).alias("part"), share, F.lit(True), *PACKED)
    )
    dealt = dealt.repartition(blocks * shares, "part", "share").sortWithinPartitions("part", "share", F.octet_length("data") / F.size("id"), "is_chunk")
    found = dealt.mapInArrow(_search(most, band), "anchor long, positive long, bound long, id long, score long")
    best_first = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def hard_negatives(
    table: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The hardest rows of other labels for each anchor and positive.

    ``anchors`` is an SQL condition on ``table``.  Scores are inner products of
    components times ``scale``, rounded down; equal scores rank by smaller id.
    An anchor's positives are its best other rows of the same label.  Negatives
    are the best rows of other labels that score ``band`` percent of what the
    positive does.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows take no part if their id, label or vector is NULL, or the vector is
    empty or holds a NULL or non-finite component.  Rows that repeat an id
    count as one, the one with the largest label, then vector.  Vectors of
    different lengths aren't compared.  An empty table gives no rows.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)) & (F.size(vector_col) > 0)
    rows = (
        table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.max(F.struct(F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vec"), F.expr(anchors).alias("anchor"))).alias("row"))
    )
    none = F.lit(0).cast("long")
    rows = rows.select("id", "row.label", "row.anchor", "row.vec", *[none.alias(c) for c in ("part", "positive", "bound")])
    rows = materialize(rows, "usable-vectors")
    with small_batches(table.sparkSession, 16):
        chunks = materialize(_packed(rows.sortWithinPartitions(F.size("vec"), "id"), scale, CHUNK), "vector-chunks")
        asking = rows.where("anchor")
        near = materialize(_best_rows(asking, chunks, scale, positives), "positives")
        bounds = near.select(F.col("anchor").alias("id"), F.col("id").alias("positive"), F.col("score").alias("bound"))
        found = _best_rows(asking.drop("positive", "bound").join(bounds, "id"), chunks, scale, negatives, band)
        found = materialize(found, "hard-negatives")
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("bound").alias("positive_score"), F.col("score").alias("negative_score"),
    )
