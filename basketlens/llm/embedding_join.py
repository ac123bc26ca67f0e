"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to unit length, so a cosine limit is a distance limit
epsilon.  They are sorted by the epsilon-wide grid cells of their leading
principal coordinates and cut into blocks.  Intervals of that sequence are
joined recursively: two intervals whose bounding boxes are more than epsilon
apart hold no link and are skipped with all that lies below them.  The block
pairs that remain are compared exactly in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.components import connected_components
from basketlens.llm.tables import materialize

#: Principal coordinates used for the order and the boxes, vectors a block, and intervals joined into the next larger one.
DIMS, BLOCK, FAN = 6, 1000, 8
#: Vectors that the principal directions are fitted on; any directions give the same links.
FIT_ROWS = 20_000
BOX = [f"{side}{d}" for side in ("lo", "hi") for d in range(DIMS)]


def unit_vectors(table: DataFrame, id_col: str, vector_col: str, group_col: str) -> DataFrame:
    """Usable vectors as unit length doubles: ``id``, ``grp``, ``vec`` and ``key`` (equal for equal vectors)."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, g, v in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                v = np.array([math.nan if x is None else x for x in v], np.float64)
                if len(v) and np.isfinite(v).all() and (top := np.abs(v).max()) > 0:
                    v = v / top
                    rows.append((i, g, (v / np.linalg.norm(v) + 0.0).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.binary()))],
                ["id", "grp", "vec"],
            )

    rows = table.select(F.col(id_col).cast("long"), F.col(group_col).cast("string"), F.col(vector_col).cast("array<double>"))
    rows = rows.where(f"`{group_col}` is not null and `{id_col}` is not null and `{vector_col}` is not null")
    return rows.mapInArrow(scale, "id long, grp string, vec binary").withColumn("key", F.sha2("vec", 256))


def principal_directions(vectors: DataFrame, length: int) -> np.ndarray:
    """Orthonormal directions (length x DIMS) in which a bounded sample varies most."""
    share = min(1.0, FIT_ROWS / max(vectors.count(), 1))
    sample = vectors.where((F.octet_length("vec") == 8 * length) & (F.pmod(F.xxhash64("key"), F.lit(10**6)) <= share * 10**6))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, length)
            x = np.c_[x, np.ones(len(x))]
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["m"])

    m = np.frombuffer(bytes(sample.select("vec").repartition(1).mapInArrow(moments, "m binary").first()["m"]))
    m = m.reshape(length + 1, length + 1)
    mean = m[:-1, -1] / max(m[-1, -1], 1)
    directions = np.linalg.eigh(m[:-1, :-1] / max(m[-1, -1], 1) - np.outer(mean, mean))[1][:, ::-1][:, :DIMS]
    return np.pad(directions, ((0, 0), (0, max(0, DIMS - length))))


def grid_blocks(vectors: DataFrame, eps: float) -> DataFrame:
    """Blocks of vectors in grid order: group, position, bounding box, ids, copies and data."""
    lengths = [r[0] for r in vectors.select((F.octet_length("vec") / 8).cast("int")).distinct().collect()]
    directions = {n: principal_directions(vectors, n) for n in lengths}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [np.frombuffer(v) @ directions[len(v) // 8] for v in batch.column(3).to_pylist()]
            points = np.array(points).reshape(-1, DIMS)
            cells = pa.array(np.floor(points / eps).astype(int).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, cells, pa.array(points.tolist(), pa.list_(pa.float64()))],
                ["grp", "id", "n", "vec", "cells", "point"],
            )

    # Vectors of different lengths never link, so the length is part of the group.
    grp = F.concat_ws(":", F.octet_length("vec").cast("string"), "grp").alias("grp")
    placed = vectors.select(grp, "id", "n", "vec").mapInArrow(
        project, "grp string, id long, n long, vec binary, cells array<long>, point array<double>"
    )
    placed = materialize(placed, "grid-cells")
    parts = max(1, math.ceil(placed.count() / (20 * BLOCK)))
    ordered = placed.repartitionByRange(parts, "grp", "cells", "id").sortWithinPartitions("grp", "cells", "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        number = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (row[0] != held[0][0] or len(held) == BLOCK):
                    yield _block(held, number)
                    held, number = [], number + 1
                held.append(row)
        if held:
            yield _block(held, number)

    box = ", ".join(f"{c} double" for c in BOX)
    blocks = ordered.select("grp", "id", "n", "vec", "point").mapInArrow(
        cut, f"grp string, number int, {box}, ids binary, copies binary, data binary"
    )
    return materialize(blocks.withColumn("part", F.spark_partition_id()), "grid-blocks")


def _block(rows: list[tuple], number: int) -> pa.RecordBatch:
    points = np.array([r[4] for r in rows])
    binary = [np.array([r[k] for r in rows], np.int64).tobytes() for k in (1, 2)] + [b"".join(r[3] for r in rows)]
    box = [*points.min(0), *points.max(0)]
    return pa.RecordBatch.from_arrays(
        [pa.array([rows[0][0]]), pa.array([number], pa.int32()), *(pa.array([float(x)]) for x in box),
         *(pa.array([b], pa.binary()) for b in binary)],
        ["grp", "number", *BOX, "ids", "copies", "data"],
    )


def near_intervals(blocks: DataFrame, eps: float) -> DataFrame:
    """Pairs of block positions (a <= b) of a group whose boxes lie within ``eps``."""
    levels = [blocks.select("grp", "seq", *BOX)]
    while levels[-1].agg(F.max("seq")).first()[0]:
        wider = [F.min(c).alias(c) for c in BOX[:DIMS]] + [F.max(c).alias(c) for c in BOX[DIMS:]]
        above = levels[-1].groupBy("grp", F.floor(F.col("seq") / FAN).alias("seq")).agg(*wider)
        levels.append(materialize(above, "grid-intervals"))
    pairs = levels[-1].select("grp", F.col("seq").alias("a"), F.col("seq").alias("b"))
    for level in reversed(levels[:-1]):
        sides = []
        for side in ("a", "b"):
            names = [F.col(c).alias(f"{side}_{c}") for c in BOX]
            sides.append(level.select("grp", F.col("seq").alias(f"{side}_seq"), F.floor(F.col("seq") / FAN).alias(side), *names))
        gaps = [
            F.greatest(F.lit(0.0), F.col(f"a_lo{d}") - F.col(f"b_hi{d}"), F.col(f"b_lo{d}") - F.col(f"a_hi{d}"))
            for d in range(DIMS)
        ]
        pairs = (
            pairs.join(sides[0], ["grp", "a"]).join(sides[1], ["grp", "b"])
            .where((F.col("a_seq") <= F.col("b_seq")) & (sum(g * g for g in gaps) <= eps * eps * (1 + 1e-9)))
            .select("grp", F.col("a_seq").alias("a"), F.col("b_seq").alias("b"))
        )
        pairs = materialize(pairs, "near-intervals")
    return pairs


def _compare(limit: float):
    """Compare block pairs: number of links per vector, and links that join the same components."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *sides in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, copies = ([np.frombuffer(b, np.int64) for b in pair] for pair in (sides[:2], sides[2:4]))
                x, y = (np.frombuffer(b).reshape(len(i), -1) for b, i in zip(sides[4:], ids, strict=True))
                near = x @ y.T >= limit
                if same:
                    np.fill_diagonal(near, False)
                left, right = spanning_links(near)
                none = np.full(0, 0, np.int64)
                degrees = [(ids[0], near @ copies[1])] + ([] if same else [(ids[1], near.T @ copies[0])])
                a = np.concatenate([ids[0][left], *(i[n > 0] for i, n in degrees), none])
                n = np.concatenate([np.zeros(len(left), np.int64), *(n[n > 0] for _, n in degrees)])
                b = np.concatenate([ids[1][right], np.full(len(a) - len(left), -1)])
                columns = [pa.array(a), pa.array(b, mask=np.arange(len(a)) >= len(left)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n"])

    return compare


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of links that connect whatever the true entries connect."""
    left, right = [], []
    open_rows, open_cols = near.any(1), near.any(0)
    while open_rows.any():
        front = np.array([open_rows.argmax()])
        open_rows[front] = False
        while len(front):
            reached = near[front] & open_cols
            cols = np.flatnonzero(reached.any(0))
            left.append(front[reached[:, cols].argmax(0)])
            right.append(cols)
            open_cols[cols] = False
            back = near[:, cols] & open_rows[:, None]
            front = np.flatnonzero(back.any(1))
            left.append(front)
            right.append(cols[back[front].argmax(1)] if len(front) else front)
            open_rows[front] = False
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def near_duplicate_vectors(
    table: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for every row of ``table``.

    Two rows link when their groups are equal and their cosine is at least
    ``min_cosine``.  Rows whose group, id or vector is NULL, whose vector is
    zero or holds a NULL or non-finite component, link with nothing.  Equal
    vectors are compared once and counted as often as they occur; a repeated
    row is another row.
    """
    eps = math.sqrt(2 - 2 * min_cosine) + 1e-9
    vectors = materialize(unit_vectors(table, id_col, vector_col, group_col), "unit-vectors")
    rows = table.select(F.col(id_col).alias("id"))
    distinct = vectors.groupBy("grp", "key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("vec").alias("vec"))
    distinct = materialize(distinct, "distinct-vectors")
    if distinct.isEmpty():
        links = table.sparkSession.createDataFrame([], "id long, n_links long, component_id long")
    else:
        blocks = grid_blocks(distinct, eps)
        in_order = Window.partitionBy("grp").orderBy("part", "number")
        numbered = blocks.select("grp", "part", "number", *BOX).withColumn("seq", F.row_number().over(in_order) - 1)
        numbered = materialize(numbered, "block-order")
        placed = blocks.select("part", "number", "ids", "copies", "data").join(numbered.select("grp", "seq", "part", "number"), ["part", "number"])
        side = {s: placed.select("grp", F.col("seq").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "data")]) for s in "ab"}
        pairs = near_intervals(numbered, eps).join(side["a"], ["grp", "a"]).join(side["b"], ["grp", "b"])
        found = pairs.select((F.col("a") == F.col("b")).alias("same"), "ids_a", "ids_b", "copies_a", "copies_b", "data_a", "data_b")
        found = materialize(found.mapInArrow(_compare(min_cosine), "a long, b long, n long"), "vector-links")
        degrees = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
        parts = connected_components(found.where("b is not null").select("a", "b"))
        totals = (
            distinct.select("grp", "key", "id", F.col("n").alias("copies"))
            .join(degrees, "id", "left")
            .join(parts.withColumnRenamed("node", "id"), "id", "left")
            .select("grp", "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        )
        links = vectors.select("grp", "key", "id").join(materialize(totals, "vector-totals"), ["grp", "key"])
        links = links.select("id", "n_links", "component_id").dropDuplicates(["id"])
    return rows.join(links, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").cast("long").alias("component_id"),
        (F.coalesce("component_id", "id").eqNullSafe(F.col("id"))).alias("kept"),
    )
