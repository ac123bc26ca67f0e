"""Table upkeep: splitting good from unreadable rows, de-duplication,
latest-row-per-key merges and per-column quality counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.parsing import (
    event_timestamp,
    is_decimal_text,
    strict_timestamp,
    strip_blanks,
)
from basketlens.operators.prepare import type_shop_events

#: Yes-or-no marks of a row that one long holds.
FAULTS = 62


def shop_event_is_good(raw: DataFrame) -> Column:
    """A raw clickstream row is loadable if its time and its user id can be read."""
    return event_timestamp(raw["event_time"]).isNotNull() & raw["user_id"].try_cast("bigint").isNotNull()


def split_shop_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, unreadable rows with their original text)."""
    good = shop_event_is_good(raw)
    return type_shop_events(raw.where(good)), raw.where(~good)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """The last row of each ``key`` in ``order_by`` order, other columns whole.

    ``max_by`` over a struct is a partial aggregate: every task keeps one
    candidate per key, so a key with many versions costs no more than one.
    """
    data_cols = [c for c in df.columns if c not in order_by]
    latest = F.max_by(F.struct(*data_cols), F.struct(*order_by))
    return df.groupBy(key).agg(latest.alias("_row")).select("_row.*")


def changed_columns(df: DataFrame, key: str) -> DataFrame:
    """Keys delivered as two or more distinct rows, and the columns that differ.

    A column differs when its values disagree, NULL differing from any value.
    ``min``/``max``/``count`` per column are partial aggregates, so no group's
    rows are gathered.
    """
    rows = df.distinct()
    others = [c for c in df.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        aggs += [
            (F.min(c) != F.max(c)).alias(f"_ne{i}"),
            F.count(c).alias(f"_n{i}"),
        ]
    grouped = rows.groupBy(key).agg(*aggs).where(F.col("versions") >= 2)
    flags = [
        F.when(
            F.coalesce(F.col(f"_ne{i}"), F.lit(False))
            | ((F.col(f"_n{i}") > 0) & (F.col(f"_n{i}") < F.col("versions"))),
            F.lit(c),
        )
        for i, c in enumerate(others)
    ]
    return grouped.select(
        F.col(key),
        F.col("versions"),
        F.array_sort(F.array_compact(F.array(*flags))).alias("changed_columns"),
    )


def parse_fails(kind: str, c: str) -> Column:
    """Whether ``c`` holds a value that does not parse as ``kind``.

    kinds: 'event_time' (first 19 characters as a timestamp), 'time'
    (timestamp, blanks around allowed), 'decimal' (decimal text), 'text'
    (always parses).
    """
    col = F.col(c).cast("string")
    if kind == "event_time":
        ok = event_timestamp(col).isNotNull()
    elif kind == "time":
        ok = strict_timestamp(strip_blanks(col)).isNotNull()
    elif kind == "decimal":
        ok = is_decimal_text(col)
    else:
        return F.lit(False)
    return col.isNotNull() & ~ok


def column_quality(df: DataFrame, table_name: str, kinds: dict[str, str]) -> DataFrame:
    """Per column: rows, NULLs, unparsable values and the table's repeated rows.

    The table is read once.  A row counts by a 128-bit hash of its values and
    by one bit for each NULL and each unparsable value, so tasks never hold
    whole rows; equal rows agree in both.  The wide result is unpivoted into
    one row per column.
    """
    cols = df.columns
    faults = [f for c in cols for f in (F.col(c).isNull(), parse_fails(kinds.get(c, "text"), c))]
    # A hash skips NULLs, whose places are in the bits.
    keys = {f"_hash{i}": F.xxhash64(F.lit(i), *cols) for i in range(2)}
    for at in range(0, len(faults), FAULTS):
        bits = [F.when(f, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, f in enumerate(faults[at : at + FAULTS])]
        keys[f"_faults{at // FAULTS}"] = reduce(Column.bitwiseOR, bits)

    def rows_with(fault: int) -> Column:
        has = F.col(f"_faults{fault // FAULTS}").bitwiseAND(F.lit(1 << fault % FAULTS)) != 0
        return F.coalesce(F.sum(F.when(has, F.col("_repeats"))), F.lit(0))

    aggs = [F.coalesce(F.sum("_repeats"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for i in range(len(cols)):
        aggs += [rows_with(2 * i).alias(f"n{i}"), rows_with(2 * i + 1).alias(f"u{i}")]
    wide = df.select(*[k.alias(name) for name, k in keys.items()]).groupBy(*keys).agg(F.count(F.lit(1)).alias("_repeats")).agg(*aggs)
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").cast("bigint").alias("nulls"),
                    F.col(f"u{i}").cast("bigint").alias("unparsable"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows"),
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        per_col.alias("c"),
    ).select(
        "table_name", "c.column_name", "rows", "c.nulls", "c.unparsable", "repeated_rows"
    )
