"""Sketch-based reports: distinct counts, quantiles and heavy hitters.

Each is a mergeable aggregate (HyperLogLog++, a quantile or a frequent-items
sketch), computed per task and combined, so the cost is one pass and the
state per group is bounded by the sketch size, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.parsing import month_start
from basketlens.operators.behaviour import is_purchase, top_category


def approx_daily_unique_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per event date (HyperLogLog++, ``rsd`` error)."""
    return (
        events.where(F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("event_date")
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def approx_distinct_customers_by_method(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact transactions and estimated distinct customers per method and month."""
    return (
        tx.where(F.col("transaction_date").isNotNull())
        .groupBy("payment_method", month_start("transaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
    )


def approx_price_quantiles_by_category(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile of purchase prices per top-level category.

    A quantile sketch per category: the returned values' ranks are within
    n / ``accuracy`` of the exact ranks.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        events.where(is_purchase() & F.col("price").isNotNull() & F.col("category_code").isNotNull())
        .groupBy(top_category().alias("top_category"))
        .agg(F.count(F.lit(1)).alias("purchases"), q.alias("q"))
        .select(
            "top_category",
            "purchases",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            F.col("q")[3].alias("p95"),
        )
    )


def heavy_hitter_products(events: DataFrame, share: float = 0.0045, tracked: int = 5000) -> DataFrame:
    """Products whose view count exceeds ``share`` of all views.

    One global aggregate holds a frequent-items sketch of ``tracked`` products
    beside the number of views, so products are neither shuffled nor counted
    one by one.  At the default size an estimate is off by less than 0.05 % of
    all views.
    """
    most = math.ceil(1 / share) + 1
    top = F.expr(f"approx_top_k(product_id, {most}, {tracked})")
    found = events.where(F.col("event_type") == "view").agg(top.alias("top"), F.count(F.lit(1)).alias("views"))
    return (
        found.select("views", F.explode("top").alias("t"))
        .where(F.col("t.count") > F.lit(share) * F.col("views"))
        .select(F.col("t.item").alias("product_id"), F.col("t.count").alias("approx_views"))
    )
