"""Products: what else shoppers look at, price history, and brand demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.behaviour import is_purchase

#: Products of one session that meet in a task; larger sessions are dealt out in parts.
SESSION_PART = 300


def automated_users(events: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Users with more than ``threshold`` of all rows, so at most ``1 / threshold`` of them."""
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = events.select(F.count(F.lit(1))).scalar()
    return per_user.where(F.col("user_id").isNotNull() & (F.col("n") > F.lit(threshold) * total)).select("user_id")


def also_viewed_products(events: DataFrame, most: int = 10, part: int = SESSION_PART) -> DataFrame:
    """For every product the ``most`` others that the most sessions viewed as well.

    Rows of automated users don't count.  Ties go to the product that fewer
    sessions viewed, then to the smaller id.  Products of a session meet in
    pairs; a session with more than ``part`` of them is dealt into parts, and
    each two parts meet under a key of their own, so many tasks share it.
    """
    views = (
        events.where((F.col("event_type") == "view") & F.col("user_session").isNotNull())
        .join(F.broadcast(automated_users(events)), "user_id", "left_anti")
        .select("user_session", "product_id")
        .distinct()
    )
    large = views.groupBy("user_session").agg(F.ceil(F.count(F.lit(1)) / part).alias("parts")).where("parts > 1")
    dealt = views.join(large, "user_session", "left").select(
        "user_session", "product_id", F.coalesce("parts", F.lit(1)).alias("parts")
    ).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("parts")))
    left = dealt.select(
        "user_session", F.col("product_id").alias("a"), F.col("own").alias("low"),
        F.explode(F.sequence("own", F.col("parts") - 1)).alias("high"),
    )
    right = dealt.select(
        "user_session", F.col("product_id").alias("b"), F.col("own").alias("high"),
        F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("low"),
    )
    pairs = (
        left.join(right, ["user_session", "low", "high"])
        .where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared_sessions"))
    )

    def direction(product: str, other: str) -> F.Column:
        return F.struct(F.col(product).alias("product_id"), F.col(other).alias("other_product_id"), "shared_sessions")

    viewed = views.groupBy(F.col("product_id").alias("other_product_id")).agg(F.count(F.lit(1)).alias("sessions"))
    ranking = Window.partitionBy("product_id").orderBy(F.desc("shared_sessions"), "sessions", "other_product_id")
    return (
        pairs.select(F.inline(F.array(direction("a", "b"), direction("b", "a"))))
        .join(viewed, "other_product_id")
        .withColumn("other_rank", F.row_number().over(ranking))
        .where(F.col("other_rank") <= most)
        .select("product_id", "other_rank", "other_product_id", "shared_sessions")
    )


def product_price_history(events: DataFrame) -> DataFrame:
    """Periods in which a product kept its price, with the purchases in each.

    Of several prices at one time the lowest holds, until the product's next
    time with another one.  Purchases before a product's first price belong to
    no period.  Pass distinct raw rows to count re-sent purchases once.  The
    windows see one row per product and second, however many events it has.
    """
    price = F.when(F.col("price") > 0, F.col("price"))
    times = (
        events.where(F.col("event_time").isNotNull() & (price.isNotNull() | is_purchase()))
        .groupBy("product_id", "event_time")
        .agg(F.min(price).alias("price"), F.count_if(is_purchase()).alias("purchases"))
    )
    by_time = Window.partitionBy("product_id").orderBy("event_time")
    before = F.last("price", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    periods = (
        times.withColumn("changed", F.col("price").isNotNull() & ~F.col("price").eqNullSafe(before))
        .withColumn("period", F.count_if("changed").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .where("period > 0")
        .groupBy("product_id", "period")
        .agg(F.min("event_time").alias("valid_from"), F.min_by("price", "event_time").alias("price"), F.sum("purchases").alias("purchases"))
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return periods.select("product_id", "valid_from", next_from.alias("valid_to"), "price", "purchases")


def brand_demand_forecast(
    sales: DataFrame, cutoff: dt.date, weeks: int = 4, spans: tuple[int, ...] = (1, 2, 4, 8), history: int = 26
) -> DataFrame:
    """Units that each brand will sell in each of the ``weeks`` from ``cutoff`` on, beside those it sold.

    ``sales`` are brand, date and units.  A forecast is the brand's mean week
    over the last one, two, four or eight.  Which of these spans serves best is
    tried on the weeks before the cutoff: each forecasts the last ``weeks`` from
    those before them, and the span with the smallest error over all brands is
    taken.  Only the last ``history`` weeks matter.  Brands first sold from
    ``cutoff`` on have no row.
    """
    week = F.floor(F.datediff("date", F.lit(cutoff)) / 7)
    weekly = sales.where(F.col("brand").isNotNull() & (week < weeks)).groupBy("brand", week.alias("week")).agg(F.sum("units").alias("units"))
    # One short list per brand: units of the weeks -history to weeks - 1.
    per_brand = weekly.groupBy("brand").agg(F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sold"))
    every = F.sequence(F.lit(-history).cast("long"), F.lit(weeks - 1).cast("long"))
    per_brand = per_brand.where("first < 0").select("brand", F.transform(every, lambda w: F.coalesce(F.try_element_at("sold", w), F.lit(0.0))).alias("units"))

    def mean_before(week_no: int, span: int) -> F.Column:
        last = F.slice("units", history + week_no - span + 1, span)
        return F.greatest(F.aggregate(last, F.lit(0.0), lambda total, x: total + x) / span, F.lit(0.0))

    def error(span: int) -> F.Column:
        return F.sum(sum(F.abs(mean_before(-weeks, span) - F.col("units")[history - weeks + k]) for k in range(weeks)))

    errors = per_brand.agg(*(F.coalesce(error(s), F.lit(0.0)) for s in spans)).first()
    best = spans[min(range(len(spans)), key=lambda i: errors[i])]
    each_week = F.posexplode(F.slice("units", history + 1, weeks)).alias("ahead", "actual_units")
    return per_brand.select("brand", mean_before(0, best).alias("forecast_units"), each_week).select(
        "brand", F.date_add(F.lit(cutoff), F.col("ahead") * 7).alias("week_start"), "forecast_units", "actual_units"
    )


def daily_shopper_sketches(events: DataFrame, log2_size: int = 14) -> DataFrame:
    """A mergeable sketch of the distinct shoppers of every event date, within about 1 %."""
    return events.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(F.hll_sketch_agg("user_id", log2_size).alias("users"))


def shoppers_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct shoppers in every range (start_date, end_date, both included) from daily sketches; 0 without rows."""
    days = ranges.distinct().withColumn("event_date", F.explode(F.sequence("start_date", "end_date")))
    merged = days.join(sketches, "event_date", "left").groupBy("start_date", "end_date").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("start_date", "end_date", F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("approx_users"))
