"""Mixing sources to target weights.

Every row gets a hash-random key.  Rows are dealt to key ranges within their
source, ranges are sorted, and word counts are summed along that order: first
per range, then inside each range.  The mix takes each source's words along
the order up to its exact budget, starting again from the front when the
budget exceeds the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.tables import located, materialize, stored
from basketlens.operators.prepare import checked_broadcast

WORD_BYTES = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
#: Rows that one key range of a source holds on average.
RANGE_ROWS = 4_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL counts as none.

    Counted as the characters that follow white space or start the text, on a
    copy in which all else is removed, so no array of words is built.
    """
    flat = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.regexp_count(flat, F.lit("[^ ]++")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Sources ordered by code point, NULL last, take ``weights`` in turn.  All
    targets together equal all sizes together; a target stops at
    ``max_epochs`` times its source, and the rest is shared by weight among the
    others.  With sources ordered by the level at which they stop, the common
    level per weight is the largest over all prefixes of stopped sources.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_epochs)
    by_stop = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        sizes.select("source", "source_size", place.alias("place"), weight.alias("weight"), cap.alias("cap"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    table: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """How many words of every row the mix takes, repeats counted.

    Returns ``at``, ``id``, ``size``, ``source``, ``source_size``, ``target``
    and ``taken``.  A source's ``taken`` adds up to its target rounded to a
    word; only the row at the cut is taken in part.  The order depends on
    ``seed``, id, text and stored position alone, so reruns agree.  Rows
    without words take nothing; an empty table gives no rows.
    """
    text = F.col(f"row.`{text_col}`")
    rows = located(table).select(
        "at",
        F.col(f"row.`{id_col}`").alias("id"),
        F.col(f"row.`{source_col}`").alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(f"row.`{id_col}`"), text).alias("key"),
    )
    rows = materialize(rows, "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sources, weights, max_epochs).join(
        sources.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))
    )
    targets = checked_broadcast(materialize(targets.drop("s"), "mix-targets").withColumnRenamed("source", "s"))

    # Keys are uniform over 64 bits, so equal key ranges hold near equal numbers of rows.
    ranges = F.ceil(F.col("n") / RANGE_ROWS)
    unit = F.col("key") / F.lit(2.0**64) + 0.5
    dealt = rows.join(targets, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "range", F.least(F.floor(unit * ranges), ranges - 1)
    )
    in_source = Window.partitionBy("rs").orderBy("rr").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col("source").alias("rs"), F.col("range").alias("rr"))
        .agg(F.sum("size").alias("words"))
        .select("rs", "rr", F.coalesce(F.sum("words").over(in_source), F.lit(0)).alias("start"))
    )
    in_range = Window.partitionBy("source", "range").orderBy("key", "id", "at")
    before = F.coalesce(F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = F.col("budget") - F.col("epochs") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start") - F.col("before")))
    return (
        dealt.withColumn("before", before)
        .join(
            checked_broadcast(materialize(starts, "mix-ranges")),
            F.col("source").eqNullSafe(F.col("rs")) & (F.col("range") == F.col("rr")),
        )
        .withColumns({"budget": budget, "epochs": epochs})
        .select(
            "at", "id", "size", "source", "source_size", "target",
            (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"),
        )
    )


def mixed_rows(table: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows that the mix takes: one per epoch, the last cut to its words.

    Keeps the columns of ``table``.  Rows of which nothing is taken are left out.
    """
    table = stored(table)
    taken = mix_sources(table, text_col=text_col, **options).where("taken > 0").select("at", "size", "taken")
    taken = checked_broadcast(materialize(taken, "mix-taken"))
    whole = F.array_repeat(F.col("size"), F.floor(F.col("taken") / F.col("size")).cast("int"))
    part = F.col("taken") % F.col("size")
    words = F.explode(F.when(part > 0, F.concat(whole, F.array(part))).otherwise(whole))
    text = F.col(f"row.`{text_col}`")
    n = F.col("words").cast("int")
    cut = F.array_join(F.slice(F.split(text, WORD_END, n + 1), 1, n), "")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(text)
    return (
        located(table)
        .join(taken, "at")
        .select("row", "size", words.alias("words"))
        .select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in table.columns])
    )
