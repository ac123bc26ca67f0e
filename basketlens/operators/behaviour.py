"""Shopper-behaviour reports over the typed clickstream.

Input is the frame of ``type_shop_events``: ``event_time`` (timestamp_ntz),
``event_date``, ``event_type`` as stored, ``brand``, ``price`` (double),
``user_id`` and the other columns.  A purchase is an event whose type
contains 'purchase' (case-sensitive): ' purchase' and 'purchase_retry'
count, 'Purchase' and NULL do not.

Every report is one or two hash aggregations with map-side partial
aggregation, so a user or brand holding a large share of the rows costs no
more than any other key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.banding import first_match
from basketlens.functions.parsing import month_start, round_half_up, week_start

# RFM value tiers: (score must exceed, label), tested in this order; a score
# of 1 or less, or NULL, gets no tier.
RFM_TIERS: tuple[tuple[float, str], ...] = (
    (300, "重要价值用户"),  # key customer, high value
    (220, "重要发展用户"),  # key customer, to develop
    (190, "重要挽留用户"),  # key customer, to retain
    (160, "一般价值用户"),  # ordinary customer, value
    (130, "一般发展用户"),  # ordinary customer, to develop
    (100, "一般挽留用户"),  # ordinary customer, to retain
    (1, "一般用户"),  # ordinary customer
)


def is_purchase(event_type: Column | str = "event_type") -> Column:
    """Case-sensitive substring test for purchase events (NULL is false)."""
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.coalesce(c.contains("purchase"), F.lit(False))


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def top_brands_by_purchases(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` brands with the most purchase events (ties: brand ascending).

    No date filter; repeated rows each count; NULL brand is left out and
    brand text is compared exactly.
    """
    return (
        events.where(is_purchase() & F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("purchases"))
        .orderBy(F.desc("purchases"), F.asc("brand"))
        .limit(n)
    )


def user_recency(
    events: DataFrame, as_of: str | dt.date = "2019-12-01", purchases_only: bool = False
) -> DataFrame:
    """Days from each user's latest event date to ``as_of``.

    By default the latest event of any type counts; ``purchases_only`` gives
    the textbook recency of the latest purchase.  Negative when the event is
    after ``as_of``.
    """
    rows = events.where(F.col("user_id").isNotNull())
    if purchases_only:
        rows = rows.where(is_purchase() & F.col("event_date").isNotNull())
    return rows.groupBy("user_id").agg(
        F.datediff(_date(as_of), F.max("event_date")).alias("recency")
    )


def user_recency_of_purchase(events: DataFrame, as_of: str | dt.date = "2019-12-01") -> DataFrame:
    """Latest purchase date per user and the days from it to ``as_of``."""
    last = (
        events.where(F.col("user_id").isNotNull() & is_purchase() & F.col("event_date").isNotNull())
        .groupBy("user_id")
        .agg(F.max("event_date").alias("last_purchase_date"))
    )
    return last.select(
        "user_id",
        "last_purchase_date",
        F.datediff(_date(as_of), F.col("last_purchase_date")).alias("recency"),
    )


def user_frequency(events: DataFrame) -> DataFrame:
    """Purchase events per user, NULL prices and repeats included."""
    return (
        events.where(is_purchase() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def user_monetary(events: DataFrame) -> DataFrame:
    """Purchase spend per user, half-up to 2 decimals; NULL if all prices NULL."""
    return (
        events.where(is_purchase() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(round_half_up(F.sum("price"), 2).alias("monetary"))
    )


def rfm_tier(score: Column, tiers: Sequence[tuple[float, str]] = RFM_TIERS) -> Column:
    """Label of the first tier whose threshold the score exceeds, else NULL."""
    return first_match([(score > threshold, label) for threshold, label in tiers])


def rfm_totals(events: DataFrame) -> DataFrame:
    """Per user: latest event date, purchase count and purchase spend.

    The three partial results of RFM in one aggregation (one scan, one
    shuffle).  They combine by max, sum and sum, so totals of
    separate slices of events can be added up later.
    """
    purchase = is_purchase()
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("event_date").alias("last_date"),
            F.count_if(purchase).alias("frequency"),
            F.sum(F.when(purchase, F.col("price"))).alias("spend"),
        )
    )


def rfm_from_totals(
    totals: DataFrame,
    as_of: str | dt.date = "2019-12-01",
    tiers: Sequence[tuple[float, str]] = RFM_TIERS,
) -> DataFrame:
    """Recency, frequency, monetary, score and tier from ``rfm_totals`` rows."""
    recency = F.datediff(_date(as_of), F.col("last_date"))
    monetary = round_half_up(F.col("spend"), 2)
    return (
        totals.where(F.col("frequency") > 0)
        .select(
            "user_id",
            recency.alias("recency"),
            F.col("frequency"),
            monetary.alias("monetary"),
        )
        .withColumn(
            "score",
            round_half_up(
                F.lit(100) - F.col("recency") + F.col("frequency") + F.col("monetary"), 2
            ),
        )
        .withColumn("segment", rfm_tier(F.col("score"), tiers))
    )


def rfm_scores(
    events: DataFrame,
    as_of: str | dt.date = "2019-12-01",
    purchases_only: bool = False,
    tiers: Sequence[tuple[float, str]] = RFM_TIERS,
) -> DataFrame:
    """Per buyer: recency, frequency, monetary, score and value tier.

    A buyer is a non-NULL user with at least one purchase event.  Recency
    counts days from the latest event of any type (or of a purchase with
    ``purchases_only``) to ``as_of``; frequency counts purchase events;
    monetary sums purchase prices, half-up to 2 decimals.  score =
    round(100 - recency + frequency + monetary, 2), NULL if any part is NULL.
    """
    if not purchases_only:
        return rfm_from_totals(rfm_totals(events), as_of, tiers)
    purchase = is_purchase()
    totals = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(F.when(purchase, F.col("event_date"))).alias("last_date"),
            F.count_if(purchase).alias("frequency"),
            F.sum(F.when(purchase, F.col("price"))).alias("spend"),
        )
    )
    return rfm_from_totals(totals, as_of, tiers)


def rfm_segment_counts(
    events: DataFrame,
    as_of: str | dt.date = "2019-12-01",
    purchases_only: bool = False,
    tiers: Sequence[tuple[float, str]] = RFM_TIERS,
) -> DataFrame:
    """Buyers per value tier, NULL tier included, ordered by label (NULL first)."""
    return (
        rfm_scores(events, as_of, purchases_only, tiers)
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy(F.asc_nulls_first("segment"))
    )


def hourly_purchase_revenue(events: DataFrame, day: str | dt.date = "2019-11-12") -> DataFrame:
    """Purchase revenue per wall-clock hour of one day, half-up to 2 decimals.

    Hours without a purchase are absent; an hour whose prices are all NULL
    has NULL revenue.
    """
    return (
        events.where((F.col("event_date") == _date(day)) & is_purchase())
        .groupBy(F.hour("event_time").alias("event_hour"))
        .agg(round_half_up(F.sum("price"), 2).alias("revenue"))
        .orderBy("event_hour")
    )


def hourly_purchase_revenue_all_days(events: DataFrame) -> DataFrame:
    """Purchase count and revenue for every date and wall-clock hour."""
    return (
        events.where(is_purchase() & F.col("event_time").isNotNull())
        .groupBy(
            F.col("event_date"),
            F.hour("event_time").alias("event_hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            round_half_up(F.sum("price"), 2).alias("revenue"),
        )
    )


def daily_purchase_counts(events: DataFrame) -> DataFrame:
    """Per event date: purchase events and all events (every row counts)."""
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count_if(is_purchase()).alias("purchases"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def daily_purchase_rate(
    events: DataFrame, start: str | dt.date = "2019-11-11", end: str | dt.date = "2019-11-17"
) -> DataFrame:
    """Purchase events / all events per day in [start, end], 5 decimals.

    The denominator counts every row of the date, NULL and unknown types
    included.  Days without a purchase are absent.  One row per day.
    """
    return (
        daily_purchase_counts(events.where(F.col("event_date").between(_date(start), _date(end))))
        .where(F.col("purchases") > 0)
        .select(
            "event_date",
            round_half_up(F.col("purchases") / F.col("events"), 5).alias("purchase_rate"),
        )
        .orderBy("event_date")
    )


def event_funnel_counts(events: DataFrame, exclude: str = "remove_from_cart") -> DataFrame:
    """Events per event type as stored, without NULL and ``exclude`` types."""
    return (
        events.where(F.col("event_type").isNotNull() & ~F.col("event_type").contains(exclude))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def week_over_week_purchase_rate(events: DataFrame, start: str | dt.date = "2019-11-11") -> DataFrame:
    """Purchase rate of each day of one week against the same weekday a week later."""
    first = _date(start)
    window = events.where(
        F.col("event_date").between(first, F.date_add(first, 13))
    )
    rates = daily_purchase_counts(window).select(
        "event_date", (F.col("purchases") / F.col("events")).alias("rate")
    )
    offsets = (
        events.sparkSession.range(7)
        .select(F.col("id").cast("int").alias("day_offset"))
        .withColumn("first_date", F.date_add(first, F.col("day_offset")))
        .withColumn("second_date", F.date_add(F.col("first_date"), 7))
    )
    r1 = rates.select(F.col("event_date").alias("first_date"), F.col("rate").alias("first_rate"))
    r2 = rates.select(F.col("event_date").alias("second_date"), F.col("rate").alias("second_rate"))
    return (
        offsets.join(r1, "first_date", "left")
        .join(r2, "second_date", "left")
        .select(
            "day_offset",
            "first_date",
            "first_rate",
            "second_date",
            "second_rate",
            (F.col("second_rate") - F.col("first_rate")).alias("change"),
        )
    )


def user_conversion_funnel(events: DataFrame) -> DataFrame:
    """Distinct users reaching view, cart and purchase, with step conversion.

    One aggregation per user turns each user into three flags, a second one
    counts the flags; no distinct-count state is kept per stage.
    """
    et = F.col("event_type")
    per_user = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(F.coalesce(et.contains("view"), F.lit(False)).cast("int")).alias("v"),
            F.max(
                F.coalesce(et.contains("cart") & ~et.contains("remove_from_cart"), F.lit(False)).cast("int")
            ).alias("c"),
            F.max(is_purchase().cast("int")).alias("p"),
        )
    )
    totals = per_user.agg(
        F.coalesce(F.sum("v"), F.lit(0)).alias("view"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("cart"),
        F.coalesce(F.sum("p"), F.lit(0)).alias("purchase"),
    )
    def stage(name: str, order: int, users: Column, prev: Column) -> Column:
        return F.struct(
            F.lit(name).alias("stage"),
            F.lit(order).alias("stage_order"),
            users.cast("bigint").alias("users"),
            prev.cast("bigint").alias("prev"),
        )

    stages = totals.select(
        F.explode(
            F.array(
                stage("view", 1, F.col("view"), F.lit(None)),
                stage("cart", 2, F.col("cart"), F.col("view")),
                stage("purchase", 3, F.col("purchase"), F.col("cart")),
            )
        ).alias("s")
    ).select("s.*")
    return stages.select(
        "stage",
        "stage_order",
        F.col("users").cast("bigint").alias("users"),
        F.when(F.col("prev") > 0, F.col("users") / F.col("prev")).alias("conversion"),
    )


def top_category(category_code: Column | str = "category_code") -> Column:
    """Text before the first '.', or the whole code when it has none."""
    return F.substring_index(F.col(category_code) if isinstance(category_code, str) else category_code, ".", 1)


def top_brands_per_category(events: DataFrame, n: int = 5) -> DataFrame:
    """Per top-level category, the ``n`` brands with the most purchase events.

    The per-group limit is planned as a window group limit on both sides of
    the shuffle, so each task sends only its top candidates per category.
    """
    counts = (
        events.where(is_purchase() & F.col("category_code").isNotNull() & F.col("brand").isNotNull())
        .groupBy(top_category().alias("top_category"), "brand")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    w = Window.partitionBy("top_category").orderBy(F.desc("purchases"), F.asc("brand"))
    return (
        counts.withColumn("brand_rank", F.row_number().over(w))
        .where(F.col("brand_rank") <= n)
        .select("top_category", "brand_rank", "brand", "purchases")
    )


def repeat_buyer_rate_by_month(events: DataFrame) -> DataFrame:
    """Per month: buyers and the share who bought on two or more distinct days."""
    per_user = (
        events.where(is_purchase() & F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        .groupBy(month_start("event_date").alias("month"), "user_id")
        .agg(F.min("event_date").alias("d0"), F.max("event_date").alias("d1"))
    )
    return (
        per_user.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("d1") > F.col("d0")).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def first_purchase_cohort_retention(events: DataFrame) -> DataFrame:
    """Weekly first-purchase cohorts and the buyers active in each later week."""
    weeks = (
        events.where(is_purchase() & F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        .select("user_id", week_start("event_date").alias("week"))
        .distinct()
    )
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = weeks.join(cohort, "user_id").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        "user_id",
    )
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.groupBy("cohort_week", "weeks_after")
        .agg(F.count(F.lit(1)).alias("active_buyers"))
        .join(sizes, "cohort_week")
        .select(
            "cohort_week",
            "weeks_after",
            "cohort_size",
            "active_buyers",
            (F.col("active_buyers") / F.col("cohort_size")).alias("retention"),
        )
    )


def brand_rolling_revenue(events: DataFrame, days: int = 7) -> DataFrame:
    """Per brand and purchase day: that day's revenue and the trailing ``days``.

    Aggregates to one row per brand and day first, then a range window over
    day numbers sums the trailing days; the window sees one row per day, not
    one per event.
    """
    daily = (
        events.where(is_purchase() & F.col("brand").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("brand", "event_date")
        .agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    )
    day_no = F.datediff(F.col("event_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("brand").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "brand", "event_date", "revenue", F.sum("revenue").over(w).alias("revenue_7d")
    )


def user_day_counts(events: DataFrame) -> DataFrame:
    """Rows and views of every user on every event date (NULL: no readable time)."""
    return events.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "view").alias("views")
    )


def crawler_traffic_share(counts: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Users holding more than ``threshold`` of all rows, and their daily share.

    ``counts`` are the rows of ``user_day_counts``.  Store them first: they are
    read for the total, the users, the days and the result, and are far fewer
    than the events.  Heavy users, at most ``1 / threshold``, are broadcast.
    """
    total = counts.select(F.sum("events")).scalar()
    heavy = (
        counts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("events").alias("n"))
        .where(F.col("n") > F.lit(threshold) * total)
        .select("user_id")
    )
    dated = counts.where(F.col("event_date").isNotNull())
    day_totals = dated.groupBy("event_date").agg(F.sum("events").alias("day_rows"))
    return (
        dated.join(F.broadcast(heavy), "user_id")
        .join(day_totals, "event_date")
        .select("user_id", "event_date", "events", (F.col("events") / F.col("day_rows")).alias("day_share"), "views")
    )


def cart_abandonment_by_day(events: DataFrame, within_hours: int = 168) -> DataFrame:
    """Per cart date: carted (user, product) pairs and those not bought in time.

    A pair is bought when the user purchases the product at or after the
    day's first cart time and within ``within_hours`` of it.  One window per
    user and product, latest event first, carries the next purchase back to
    each cart event in linear time; the pairs need no further shuffle.  The
    earliest cart event of a day also has the earliest next purchase.
    """
    bought = is_purchase() & F.col("product_id").isNotNull()
    latest_first = Window.partitionBy("user_id", "product_id").orderBy(F.desc("event_time"))
    next_buy = F.min(F.when(bought, F.col("event_time"))).over(
        latest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carts = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .where((F.col("event_type") == "cart") | is_purchase())
        .select("user_id", "product_id", "event_type", "event_date", "event_time", next_buy.alias("next_buy"))
        .where(F.col("event_type") == "cart")
        .groupBy("user_id", "product_id", F.col("event_date").alias("cart_date"))
        .agg(F.min("event_time").alias("cart_time"), F.min("next_buy").alias("next_buy"))
    )
    in_time = F.col("next_buy") <= F.col("cart_time") + F.expr(f"INTERVAL {within_hours} HOURS")
    return (
        carts.groupBy("cart_date")
        .agg(
            F.count(F.lit(1)).alias("carted_pairs"),
            F.count_if(~F.coalesce(in_time, F.lit(False))).alias("abandoned_pairs"),
        )
        .withColumn("abandonment_rate", F.col("abandoned_pairs") / F.col("carted_pairs"))
    )


def brand_conversion_rates(events: DataFrame) -> DataFrame:
    """Per brand: views, carts, purchases and purchases per view.

    Views are events of type exactly 'view', carts exactly 'cart', purchases
    as everywhere (type contains 'purchase').  NULL brand is left out; the
    rate is NULL for a brand without views.  One aggregation, partial before
    the shuffle.
    """
    et = F.col("event_type")
    counts = (
        events.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count_if(et == "view").alias("views"),
            F.count_if(et == "cart").alias("carts"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )
    return counts.withColumn(
        "purchases_per_view", F.when(F.col("views") > 0, F.col("purchases") / F.col("views"))
    )


def sale_price_check(
    events: DataFrame,
    start: str | dt.date = "2019-11-11",
    end: str | dt.date = "2019-11-17",
    days_before: int = 30,
) -> DataFrame:
    """Per product on sale: was it cheaper than its lowest price of the days before?

    ``start`` and ``end`` are the sale's first and last day.  Events of every
    type show a price; only prices above zero count.  A product without an
    earlier price has NULL in the last three columns.  One aggregation.
    """
    first, last = (dt.date.fromisoformat(str(d)) for d in (start, end))
    in_sale = F.col("event_date") >= first
    prices = events.where(
        (F.col("price") > 0) & F.col("event_date").between(first - dt.timedelta(days=days_before), last)
    )
    lowest = prices.groupBy("product_id").agg(
        F.min(F.when(in_sale, F.col("price"))).alias("sale_price"),
        F.min(F.when(~in_sale, F.col("price"))).alias("earlier_price"),
    )
    return lowest.where(F.col("sale_price").isNotNull()).select(
        "product_id",
        "sale_price",
        "earlier_price",
        ((F.col("earlier_price") - F.col("sale_price")) / F.col("earlier_price")).alias("price_cut"),
        (F.col("sale_price") < F.col("earlier_price")).alias("is_cheaper"),
    )
