"""Near-duplicate texts: a Jaccard join on word shingles with PartEnum signatures.

Sets are put into size bands.  For a band, the limit on similarity limits how
many shingles two sets can differ in, say k.  The hash domain is cut into more
than k partitions, so two similar sets agree on the content of at least one,
and that content, hashed, is a signature they share.  Sets that share a
signature are candidates; all links are confirmed on the full texts.

Equal sets are joined once, as a class.  Within the sets of a signature, each
is first compared with only two others, which joins groups of near copies at
a cost linear in their size.  Histograms of the shingles then rule out pairs
that are too different.  Of the other pairs in different components, each set
is compared with its closest partner, and at last all that still lie apart.
Near copies share many signatures; a pair counts only in the first of these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.components import connected_components
from basketlens.llm.shingles import mix, shingle_sets
from basketlens.llm.tables import located, materialize, small_batches, stored
from basketlens.operators.prepare import checked_broadcast

#: Each size band ends at this multiple of its start.
BAND = 1.4
#: Buckets of the histograms that rule out pairs, and a finer number for sets of at least LONG shingles.
BUCKETS, FINE, LONG = 128, 2048, 60
#: Highest count of a bucket.
MOST = 15
#: Sets compared with each other in one go; larger signature groups are split into pairs of parts.
GROUP = 1500
#: Lowest signatures of a set that tell whether a pair has met in an earlier one.
LOWEST = 16


@lru_cache(maxsize=10_000)
def band_plan(band: int, percent: int) -> tuple[int, int, int]:
    """First and last set size of a band, and its number of partitions.

    Sets of at most ``last`` shingles that are ``percent`` similar differ in
    at most k.  A few partitions more than k + 1 make up for those that hold no
    shingle of a typical set of the band.
    """
    first, last = math.ceil(BAND**band), math.ceil(BAND ** (band + 1)) - 1
    k = most_different(2 * last, percent)
    parts = k + 1
    for _ in range(20):
        empty = parts * math.exp(-first / parts)
        parts = k + 1 + (math.ceil(empty + 4 * math.sqrt(empty)) if k else 0)
    return first, last, parts


def most_different(both: int, percent: int) -> int:
    """Most shingles that two similar sets of ``both`` in total can hold alone."""
    return both * (100 - percent) // (100 + percent)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one sorted set, for its own band and those that a similar larger set can be in.

    A similar pair belongs to the band of its larger set.  Partitions without
    a shingle give no signature, except for the rare sets with so many that a
    similar set might agree with them on empty ones alone.
    """
    size = len(shingles)
    band = math.floor(math.log(size) / math.log(BAND) + 1e-9)
    while band_plan(band, percent)[1] < size:
        band += 1
    while band_plan(band, percent)[0] > size:
        band -= 1
    out = []
    for b in count(band):
        first, last, parts = band_plan(b, percent)
        if b > band and 100 * size < percent * first:
            break
        k = most_different(2 * last, percent)
        place = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        sums = np.add.reduceat(mix(shingles + np.uint64(1)), starts)
        out.append(mix(sums + mix(place[starts] * np.uint64(1 << 20) + np.uint64(b + 1))))
        if parts - len(starts) >= parts - k:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), place[starts])
            out.append(mix(mix(empty * np.uint64(1 << 20) + np.uint64(b + 1)) + np.uint64(7)))
    return np.concatenate(out)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 times the intersection is at least ``percent`` times the union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    if len(a) > len(b):
        a, b = b, a
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def near_duplicate_texts(
    table: DataFrame, words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``at``, ``id``, ``n_shingles`` and ``component_id`` of every row of ``table``.

    Texts are lower-cased in A-Z and split at ASCII white space.  Rows link
    when their sets of shingles are at least ``percent`` similar.  A component
    is named by its smallest id; a row without words (or with a NULL id) is
    linked with nothing and is named by its own id.
    """
    texts = located(table).select(
        "at", F.col(f"row.`{id_col}`").cast("long").alias("id"), F.coalesce(f"row.`{text_col}`", F.lit("")).alias("text")
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for s in shingle_sets((t.as_py() for t in batch.column(2)), words):
                sizes.append(len(s))
                digests.append(int((mix(s).sum(dtype=np.uint64)) ^ np.uint64(len(s))).to_bytes(8, "little") + int(mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)).to_bytes(8, "little"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())],
                ["at", "id", "n", "digest"],
            )

    at = texts.schema["at"].dataType.simpleString()
    with small_batches(table.sparkSession):
        rows = materialize(texts.mapInArrow(summarize, f"at {at}, id long, n long, digest binary"), "shingle-sets")
    classes = rows.where("n > 0 and id is not null").groupBy("digest").agg(F.min(F.struct("id", "at")).alias("first"))
    classes = materialize(classes.select("digest", "first.id", "first.at"), "shingle-classes")

    copies = rows.join(classes.select("digest", F.col("at").alias("first")), "digest", "left")
    copies = materialize(copies.where("first is null or at <> first or n = 0 or id is null").select("at"), "other-copies")
    with small_batches(table.sparkSession):
        links = _links(texts.join(checked_broadcast(copies), "at", "left_anti").select("id", "text"), words, percent)
    parts = connected_components(links).withColumnRenamed("node", "id")
    classes = materialize(classes.join(parts, "id", "left").select("digest", F.coalesce("component", "id").alias("component")), "text-components")
    return rows.join(classes, "digest", "left").select(
        "at", "id", F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )


def drop_near_duplicates(
    table: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``table`` with one row of each component of near-duplicate texts: the smallest id."""
    table = stored(table)
    groups = near_duplicate_texts(table, words, percent, id_col, text_col).where("n_shingles > 0 and id is not null")
    first = F.row_number().over(Window.partitionBy("component_id", "id").orderBy("at"))
    dropped = groups.where("id <> component_id").select("at").union(
        groups.where("id = component_id").withColumn("nth", first).where("nth > 1").select("at")
    )
    dropped = materialize(dropped, "dropped-near-copies")
    return located(table).join(checked_broadcast(dropped), "at", "left_anti").select("row.*")


def _links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar sets; ``texts`` holds one row per class."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, size = [], [], 0
            for i, s in zip(batch.column(0).to_pylist(), shingle_sets((t.as_py() for t in batch.column(1)), words), strict=True):
                found.append(signatures(s, percent))
                ids.append(np.full(len(found[-1]), i))
                size += len(found[-1])
                if size > 200_000:
                    yield _pairs(np.concatenate(found).view(np.int64), np.concatenate(ids), "sig", "id")
                    ids, found, size = [], [], 0
            if found:
                yield _pairs(np.concatenate(found).view(np.int64), np.concatenate(ids), "sig", "id")

    signed = texts.mapInArrow(sign, "sig long, id long")
    order = Window.partitionBy("sig").orderBy(F.xxhash64("id"), "id")
    shared = signed.select(
        "sig", "id", F.first("id").over(order).alias("head"), F.lag("id").over(order).alias("before"), F.lead("id").over(order).alias("after")
    ).where("before is not null or after is not null")
    shared = materialize(shared.drop("after"), "shared-signatures")

    wanted = checked_broadcast(materialize(shared.select("id").distinct(), "candidate-ids"))

    rank = lambda c: F.min(F.when(F.col(c) != F.col("id"), F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("to"))))
    few = shared.groupBy("id").agg(rank("head").alias("h"), rank("before").alias("p"))
    few = few.select("id", F.explode(F.array("h.to", "p.to")).alias("to")).where("to is not null")
    sketches = _sketches(texts.join(wanted, "id"), words)
    links = materialize(_confirm(_plausible(_ordered(few), sketches, percent), texts, words, percent), "near-links")
    for closest in (True, False):
        parts = connected_components(links)
        members = shared.select("sig", "id").join(parts.withColumnRenamed("node", "id"), "id", "left")
        members = materialize(members.select("sig", "id", F.coalesce("component", "id").alias("part")), "signature-members")
        # Similar sets share many signatures; of signatures with the same members one is enough.
        same = [F.bit_xor(F.xxhash64(F.lit(i), "id")).alias(f"same{i}") for i in range(2)]
        mixed = members.groupBy("sig").agg(F.count(F.lit(1)).alias("n"), F.min("part").alias("low"), F.max("part").alias("high"), *same)
        mixed = mixed.where("low < high").groupBy("n", "same0", "same1").agg(F.min("sig").alias("sig"))
        mixed = materialize(mixed.select("sig", "n"), "mixed-signatures")
        members = materialize(members.join(mixed, "sig"), "mixed-members")
        pairs = _open_pairs(members, sketches, percent, closest)
        links = links.union(materialize(_confirm(pairs, texts, words, percent), "near-links"))
    return links


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct()


def _pairs(a: np.ndarray, b: np.ndarray, *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], list(names))


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                a, b, ta, tb = batch.slice(at, 200).to_pydict().values()
                own = dict(zip([*a, *b], [*ta, *tb], strict=True))
                sets = dict(zip(own, shingle_sets(own.values(), words), strict=True))
                kept = [(x, y) for x, y in zip(a, b, strict=True) if similar(sets[x], sets[y], percent)]
                yield _pairs(np.array([x for x, _ in kept], np.int64), np.array([y for _, y in kept], np.int64), "a", "b")

    pairs = materialize(pairs, "pairs-to-confirm")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids-to-confirm")
    texts = texts.join(checked_broadcast(wanted), "id")
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("ta"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("tb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "ta", "tb").mapInArrow(check, "a long, b long")


def _coarse(counts: np.ndarray) -> np.ndarray:
    """Histograms of ``BUCKETS`` buckets from such of ``FINE``, one in a row."""
    return np.minimum(counts.reshape(len(counts), counts.shape[1] // BUCKETS, BUCKETS).sum(1, dtype=np.int64), MOST).astype(np.int8)


def _least_apart(a: bytes, b: bytes) -> int:
    """Shingles that two sets hold alone at least, by their histograms."""
    x, y = (np.frombuffer(c, np.int8).reshape(1, -1) for c in (a, b))
    if len(a) != len(b):
        x, y = _coarse(x), _coarse(y)
    return int(np.abs(x - y).sum(dtype=np.int64))


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their histograms do not rule out."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, na, nb = (batch.column(i).to_numpy() for i in range(4))
            least = [_least_apart(x, y) for x, y in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True)]
            keep = np.array(least, np.int64) <= (na + nb) * (100 - percent) // (100 + percent)
            yield _pairs(a[keep], b[keep], "a", "b")

    sides = [sketches.select(F.col("id").alias(s), F.col("size").alias(f"n{s}"), F.col("counts").alias(f"c{s}")) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "na", "nb", "ca", "cb")
    return both.mapInArrow(check, "a long, b long")


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """Number of shingles, and how many fall into each bucket, of every text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets((t.as_py() for t in batch.column(1)), words))
            counts = []
            for s in sets:
                n = BUCKETS if len(s) < LONG else FINE
                counts.append(np.minimum(np.bincount((s & np.uint64(n - 1)).astype(np.int64), minlength=n), MOST).astype(np.int8).tobytes())
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "counts"])

    return materialize(texts.select("id", "text").mapInArrow(sketch, "id long, size long, counts binary"), "shingle-counts")


def _open_pairs(members: DataFrame, sketches: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs that share a signature, lie in different components and may be similar.

    With ``closest``, only each set's pair with the fewest proven differences.
    """
    # A group of many sets is dealt to pairs of parts, so no task holds it whole.
    parts = F.ceil(F.col("n") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    lowest = members.groupBy("id").agg(F.slice(F.sort_array(F.collect_set("sig")), 1, LOWEST).alias("lowest"))
    dealt = (
        members.withColumn("own", own).withColumn("other", other)
        .select(
            F.xxhash64("sig", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "id", "part",
            "sig", F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
        )
        .join(sketches.join(lowest, "id"), "id")
        .select("task", "id", "part", "size", "counts", "sig", "side", "lowest")
    )
    dealt = dealt.repartition("task").sortWithinPartitions("task")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        seen = np.zeros((0, 3), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            tasks = held.column(0).to_numpy()
            whole = int(np.searchsorted(tasks, tasks[-1]))
            if whole:
                seen = _merged(seen, _first_met(held.slice(0, whole), percent), closest)
                held = held.slice(whole)
            if len(seen) > 500_000:
                yield _pairs(seen[:, 0], seen[:, 1], "a", "b")
                seen = seen[:0]
        if held is not None:
            seen = _merged(seen, _first_met(held, percent), closest)
        yield _pairs(seen[:, 0], seen[:, 1], "a", "b")

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _merged(seen: np.ndarray, more: np.ndarray, closest: bool) -> np.ndarray:
    """Distinct (a, b, differences) rows; with ``closest``, the best of every a and of every b."""
    rows = np.unique(np.r_[seen, more], axis=0)
    if not closest or not len(rows):
        return rows
    best = []
    for side in (0, 1):
        order = np.lexsort((rows[:, 1 - side], rows[:, 2], rows[:, side]))
        first = np.r_[True, np.diff(rows[order, side]) != 0]
        best.append(order[first])
    return rows[np.unique(np.concatenate(best))]


def _first_met(rows: pa.Table, percent: int) -> np.ndarray:
    """(a, b, differences) of the near pairs, without those that also meet in another task.

    Two sets of one part meet in every task of that part and count in its own.
    A pair is left to a lower signature if that is among the ``LOWEST`` of both
    sets, so its lowest common signature always keeps it.
    """
    ids, sig, side = (rows.column(name).to_numpy() for name in ("id", "sig", "side"))
    lists = rows.column("lowest").combine_chunks()
    lowest = np.full((len(ids), LOWEST), np.iinfo(np.int64).max)
    lowest[np.arange(LOWEST) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    pairs = _near_pairs(rows, percent)
    pairs = pairs[(side[pairs[:, 0]] != side[pairs[:, 1]]) | (side[pairs[:, 0]] == 0)]
    found = [np.zeros((0, 3), np.int64)]
    for at in range(0, len(pairs), 5000):
        x, y, apart = pairs[at : at + 5000].T
        common = (lowest[x][:, :, None] == lowest[y][:, None, :]).any(2)
        new = ~(common & (lowest[x] < sig[x][:, None])).any(1)
        a, b = ids[x[new]], ids[y[new]]
        found.append(np.stack([np.minimum(a, b), np.maximum(a, b), apart[new]], 1))
    return np.concatenate(found)


def _near_pairs(rows: pa.Table, percent: int) -> np.ndarray:
    """Places of two rows of one task in different components whose histograms allow a link, and how much these differ.

    Rows are sorted by task: each is compared with the row one, two, three and
    more places on while that belongs to the same task.
    """
    task, _, part, size = (rows.column(i).to_numpy() for i in range(4))
    sketches = rows.column(4).to_pylist()
    fine = np.array([len(c) == FINE for c in sketches])
    place = np.cumsum(fine) - 1
    finer = np.frombuffer(b"".join(c for c in sketches if len(c) == FINE), np.int8).reshape(-1, FINE)
    coarse = np.zeros((len(task), BUCKETS), np.int8)
    coarse[fine] = _coarse(finer)
    coarse[~fine] = np.frombuffer(b"".join(c for c in sketches if len(c) != FINE), np.int8).reshape(-1, BUCKETS)
    found = [np.zeros((0, 3), np.int64)]
    left = np.arange(len(task))
    step = 1
    while True:
        left = left[left + step < len(task)]
        left = left[task[left] == task[left + step]]
        if not len(left):
            break
        right = left + step
        step += 1
        both = size[left] + size[right]
        allowed = both * (100 - percent) // (100 + percent)
        near = (part[left] != part[right]) & (np.abs(size[left] - size[right]) <= allowed)
        a, b, allowed = left[near], right[near], allowed[near]
        for at in range(0, len(a), 5000):
            x, y = a[at : at + 5000], b[at : at + 5000]
            apart, limit = np.abs(coarse[x] - coarse[y]).sum(1, dtype=np.int64), allowed[at : at + 5000]
            sharp = np.flatnonzero(fine[x] & fine[y] & (apart <= limit))
            apart[sharp] = np.abs(finer[place[x[sharp]]] - finer[place[y[sharp]]]).sum(1, dtype=np.int64)
            x, y, apart = (v[apart <= limit] for v in (x, y, apart))
            found.append(np.stack([x, y, apart], 1))
    return np.concatenate(found)
