"""Typed loads of the four inputs from a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.prepare import (
    type_city_levels,
    type_order_lines,
    type_payments,
    type_shop_events,
)
from basketlens.sources.files import read_table, with_arrival_order

__all__ = [
    "city_levels",
    "order_lines",
    "payments",
    "raw_table",
    "read_table",
    "shop_events",
    "type_shop_events",
]


def raw_table(spark: SparkSession, data_dir: str, name: str, arrival: bool = False) -> DataFrame:
    df = read_table(spark, data_dir, name)
    return with_arrival_order(df) if arrival else df


def shop_events(
    spark: SparkSession,
    data_dir: str,
    distinct: bool = False,
    days: tuple[dt.date | str, dt.date | str] | None = None,
) -> DataFrame:
    """Typed clickstream; ``days`` (first, last) keeps only those event dates.

    The day range is also applied to the raw text (a readable event time
    starts with its 'yyyy-MM-dd' date), a string range that the Parquet scan
    uses to skip row groups; the typed date test then makes it exact.
    """
    raw = read_table(spark, data_dir, "shop_events")
    if days is not None:
        first, last = (dt.date.fromisoformat(str(d)) for d in days)
        after_last = (last + dt.timedelta(days=1)).isoformat()
        raw = raw.where((F.col("event_time") >= first.isoformat()) & (F.col("event_time") < after_last))
    typed = type_shop_events(raw.distinct() if distinct else raw)
    if days is not None:
        typed = typed.where(F.col("event_date").between(first, last))
    return typed


def order_lines(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    raw = read_table(spark, data_dir, "order_lines")
    return type_order_lines(raw.distinct() if distinct else raw)


def city_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_city_levels(read_table(spark, data_dir, "city_levels"))


def payments(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    raw = read_table(spark, data_dir, "payments")
    return type_payments(raw.distinct() if distinct else raw)
