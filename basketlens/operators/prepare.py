"""Preparation: typing raw inputs, header clean-up, hashing, counting.

Raw tables hold text; the ``type_*`` functions cast columns by name into the
typed form every report reads.  They are plain projections, so Catalyst
prunes the casts a report does not use and nothing is computed twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.parsing import (
    decimal_text,
    event_timestamp,
    integer_part,
    strict_timestamp,
    strip_blanks,
)

PAYMENT_INT_COLUMNS = (
    "Quantity",
    "Customer_Age",
    "Is_Fraudulent",
    "Account_Age_Days",
    "Transaction_Hour",
)

PAYMENT_COLUMNS = (
    "Transaction_ID",
    "Customer_ID",
    "Transaction_Amount",
    "Transaction_Date",
    "Payment_Method",
    "Product_Category",
    "Quantity",
    "Customer_Age",
    "Customer_Location",
    "Device_Used",
    "IP_Address",
    "Shipping_Address",
    "Billing_Address",
    "Is_Fraudulent",
    "Account_Age_Days",
    "Transaction_Hour",
)

SHOP_EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)


def _id(c: str) -> Column:
    return F.col(c).try_cast("bigint").alias(c)


def _passthrough(raw: DataFrame) -> list[str]:
    """Arrival-order columns ride along through the typing projections."""
    return [c for c in raw.columns if c.startswith("_arrival")]


def type_shop_events(raw: DataFrame) -> DataFrame:
    """Typed clickstream: event time (zone-free), event date, numeric price.

    ``event_time`` keeps only its first 19 characters as wall-clock time, so a
    trailing zone label is ignored; malformed times and impossible dates
    become NULL.  Other text columns stay as stored.
    """
    ts = event_timestamp("event_time")
    return raw.select(
        ts.alias("event_time"),
        F.to_date(ts).alias("event_date"),
        F.col("event_type"),
        _id("product_id"),
        _id("category_id"),
        F.col("category_code"),
        F.col("brand"),
        decimal_text("price").alias("price"),
        _id("user_id"),
        F.col("user_session"),
        *_passthrough(raw),
    )


def type_order_lines(raw: DataFrame) -> DataFrame:
    """Typed sales lines: order time, quantities and prices as numbers.

    ``units_int`` is the integer part of the quantity ('2.5' -> 2), the form
    the regional reports sum.  Brand, province and city ids stay as text.
    """
    return raw.select(
        _id("sale_ord_id"),
        strict_timestamp(strip_blanks("sale_ord_tm")).alias("sale_ord_tm"),
        _id("item_sku_id"),
        F.col("item_name"),
        F.col("brandname"),
        decimal_text("sale_qtty").alias("sale_qtty"),
        integer_part("sale_qtty").alias("units_int"),
        decimal_text("before_prefr_unit_price").alias("before_prefr_unit_price"),
        decimal_text("after_prefr_unit_price").alias("after_prefr_unit_price"),
        F.col("user_site_province_id").cast("string"),
        F.col("user_site_city_id").cast("string"),
        *_passthrough(raw),
    )


def integer_text(c: str) -> Column:
    """Whole-number text ('3', ' 3 ') to int, anything else to NULL."""
    return F.when(
        F.coalesce(F.col(c).rlike(r"^\s*[+-]?\d+\s*$"), F.lit(False)),
        strip_blanks(c).try_cast("int"),
    )


def type_city_levels(raw: DataFrame) -> DataFrame:
    """Typed city dimension: the tier as an int, text columns exactly as stored."""
    return raw.select(
        F.col("dim_city_id").cast("string"),
        F.col("dim_city_name"),
        F.col("dim_province_id").cast("string"),
        F.col("dim_province_name"),
        integer_text("city_level").alias("city_level"),
    )


def type_payments(raw: DataFrame, lower_names: bool = True) -> DataFrame:
    """Typed payments: amount as double, counts and flags as ints, date as time.

    Integer columns take the integer part of a decimal number; surrounding
    blanks are allowed everywhere and other text becomes NULL.  Text columns
    pass through unchanged.  Names are lower-cased unless ``lower_names`` is
    false.  Files that name the hour column ``trans_hour`` are read the same
    way.
    """
    if "Transaction_Hour" not in raw.columns and "trans_hour" in raw.columns:
        raw = raw.withColumnRenamed("trans_hour", "Transaction_Hour")
    cols = []
    for c in PAYMENT_COLUMNS:
        if c == "Transaction_Amount":
            expr = decimal_text(c)
        elif c == "Transaction_Date":
            expr = strict_timestamp(strip_blanks(c))
        elif c in PAYMENT_INT_COLUMNS:
            expr = integer_part(c)
        else:
            expr = F.col(c)
        cols.append(expr.alias(c.lower() if lower_names else c))
    return raw.select(*cols, *_passthrough(raw))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns; text that does not convert becomes NULL.

    A whole-number type takes the integer part of decimal text (``'12.7'``
    gives 12).  ``try_cast`` makes the result the same with ANSI mode on or
    off.  Columns not named pass through unchanged.
    """
    whole = ("tinyint", "smallint", "int", "integer", "bigint", "long")
    return df.withColumns(
        {
            c: (F.col(c).try_cast("decimal(38,10)") if t in whole else F.col(c)).try_cast(t)
            for c, t in types.items()
        }
    )


def drop_first_row_copies(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Remove the first row in ``order_by`` order and every row equal to it.

    Equality covers every column of ``df`` except the ordering columns, with
    NULL equal to NULL.  The first row is found with a top-1 (each task keeps
    one candidate), and the single row is broadcast into an anti join, so the
    table is read twice but never shuffled.
    """
    order_names = {c for c in order_by if isinstance(c, str)}
    data_cols = [c for c in df.columns if c not in order_names]
    first = df.orderBy(*order_by).limit(1).select(
        *[F.col(c).alias(f"_first_{i}") for i, c in enumerate(data_cols)]
    )
    cond = [df[c].eqNullSafe(F.col(f"_first_{i}")) for i, c in enumerate(data_cols)]
    return df.join(F.broadcast(first), on=cond, how="left_anti")


def pseudonymize(
    df: DataFrame,
    cols: Iterable[str] = ("Transaction_ID", "Customer_ID"),
    length: int = 8,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Replace ids by the first ``length`` hex digits of their MD5.

    The hash is of the UTF-8 bytes; NULL stays NULL.  Eight hex digits are 32
    unsalted bits: equal ids always give equal hashes, but different ids can
    collide and guessable ids can be recovered, so the result is neither
    anonymous nor a join key.
    """
    rename = rename or {}
    hashed = {c: F.substring(F.md5(F.col(c).cast("string")), 1, length) for c in cols}
    out = df.withColumns(hashed)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL (or NaN) in any of ``subset`` (default: all)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def row_count(df: DataFrame) -> DataFrame:
    """One-row table with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def checked_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast hint for a side proven to hold at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows of the side; a larger side is
    returned unhinted and Spark plans a shuffle join for it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
