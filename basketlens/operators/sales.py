"""Brand and regional sales reports over typed order lines and cities.

Input frames come from ``type_order_lines`` (``sale_qtty`` and prices as
doubles, ``units_int`` the integer part of the quantity) and
``type_city_levels``.  Brand and province text is compared exactly: a
trailing blank or half-width brackets make another brand.

Order lines are always aggregated to one row per join key before they meet
the city dimension, so the join moves aggregates, not lines, and a province
repeated over k city rows multiplies a total instead of k copies of lines.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketlens.functions.parsing import month_start, round_half_up
from basketlens.operators.prepare import checked_broadcast


def brand_avg_price(sales: DataFrame) -> DataFrame:
    """Unweighted mean paid unit price per brand, half-up to 2 decimals.

    Free lines (price 0) and NULL prices are left out; negative prices stay.
    NULL brand is a group.
    """
    price = F.col("after_prefr_unit_price")
    return (
        sales.where(price != 0)
        .groupBy("brandname")
        .agg(round_half_up(F.avg(price), 2).alias("avg_price"))
    )


def brand_price_stats(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and exact maximum and minimum paid price per brand.

    The median comes from a mergeable quantile sketch: its rank is within
    n / ``accuracy`` of the middle rank, exact for smaller groups.
    """
    price = F.col("after_prefr_unit_price")
    return (
        sales.where(price != 0)
        .groupBy("brandname")
        .agg(
            F.percentile_approx(price, 0.5, accuracy).alias("median_price"),
            F.max(price).alias("max_price"),
            F.min(price).alias("min_price"),
        )
    )


def brand_sales_share(sales: DataFrame) -> DataFrame:
    """Units per brand and their percentage of all units, descending.

    The grand total is a scalar subquery over the brands' totals.  It reuses
    their shuffle, so the lines are read once, and no window gathers all
    brands into one task.
    """
    per_brand = sales.groupBy("brandname").agg(F.sum("sale_qtty").alias("total_sale_qtty"))
    total = per_brand.select(F.sum("total_sale_qtty")).scalar()
    return per_brand.select(
        "brandname",
        "total_sale_qtty",
        round_half_up(F.try_divide(F.col("total_sale_qtty"), total) * 100, 2).alias("percentage"),
    ).orderBy(F.desc("total_sale_qtty"))


def _province_units(sales: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return (
        sales.where(F.col("user_site_province_id").isNotNull())
        .groupBy("user_site_province_id", *extra_keys)
        .agg(F.sum("units_int").alias("units"))
    )


def _province_names(city: DataFrame, dedupe: bool, province: str | None = None) -> DataFrame:
    """City rows per (province id, name): the multiplicity of the join."""
    rows = city.where(F.col("dim_province_id").isNotNull())
    if province is not None:
        rows = rows.where(F.col("dim_province_name") == province)
    pairs = rows.groupBy("dim_province_id", "dim_province_name").agg(
        F.count(F.lit(1)).alias("city_rows")
    )
    if dedupe:
        pairs = pairs.withColumn("city_rows", F.lit(1).cast("bigint"))
    return checked_broadcast(pairs)


def province_top_brands(
    sales: DataFrame,
    city: DataFrame,
    province: str = "山东",
    n: int = 5,
    dedupe_city: bool = False,
) -> DataFrame:
    """The ``n`` brands with the most units sold in one named province.

    Each quantity is truncated to an int.  A line counts once per city row of
    its province (a province with k city rows counts k times) unless
    ``dedupe_city``.  Ties break by brand ascending, NULL last.
    """
    names = _province_names(city, dedupe_city, province)
    return (
        _province_units(sales, ("brandname",))
        .join(names, F.col("user_site_province_id") == F.col("dim_province_id"))
        .groupBy("brandname")
        .agg(F.sum(F.col("units") * F.col("city_rows")).alias("total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("brandname"))
        .limit(n)
    )


def province_sales_ranking(
    sales: DataFrame, city: DataFrame, n: int | None = None, dedupe_city: bool = False
) -> DataFrame:
    """Truncated units per province name, all provinces, descending.

    A line counts once per city row of its province unless ``dedupe_city``,
    which counts it once per distinct (province id, name).  NULL and
    unmatched province ids drop out.
    """
    names = _province_names(city, dedupe_city)
    out = (
        _province_units(sales)
        .join(names, F.col("user_site_province_id") == F.col("dim_province_id"))
        .groupBy("dim_province_name")
        .agg(F.sum(F.col("units") * F.col("city_rows")).alias("total_sales"))
        .orderBy(F.desc("total_sales"))
    )
    return out.limit(n) if n is not None else out


def top_brands_per_province(sales: DataFrame, city: DataFrame, n: int = 5) -> DataFrame:
    """Per province name, the ``n`` brands with the most units, lines counted once."""
    names = _province_names(city, dedupe=True).select("dim_province_id", "dim_province_name")
    totals = (
        _province_units(sales, ("brandname",))
        .join(names, F.col("user_site_province_id") == F.col("dim_province_id"))
        .groupBy("dim_province_name", "brandname")
        .agg(F.sum("units").alias("total_sales"))
    )
    w = Window.partitionBy("dim_province_name").orderBy(
        F.desc_nulls_last("total_sales"), F.asc_nulls_last("brandname")
    )
    return (
        totals.withColumn("brand_rank", F.row_number().over(w))
        .where(F.col("brand_rank") <= n)
        .select("dim_province_name", "brand_rank", "brandname", "total_sales")
    )


def province_monthly_sales(sales: DataFrame, city: DataFrame) -> DataFrame:
    """Units per province name and month, with the province's share of the month."""
    names = _province_names(city, dedupe=True).select("dim_province_id", "dim_province_name")
    totals = (
        _province_units(
            sales.where(F.col("sale_ord_tm").isNotNull()).withColumn("month", month_start("sale_ord_tm")),
            ("month",),
        )
        .join(names, F.col("user_site_province_id") == F.col("dim_province_id"))
        .groupBy("dim_province_name", "month")
        .agg(F.sum("units").alias("total_sales"))
    )
    month_totals = totals.groupBy("month").agg(F.sum("total_sales").alias("month_total"))
    return totals.join(month_totals, "month").select(
        "dim_province_name",
        "month",
        "total_sales",
        F.try_divide(F.col("total_sales"), F.col("month_total")).alias("month_share"),
    )


def brand_discount_depth(sales: DataFrame) -> DataFrame:
    """Per brand: priced lines, discounted lines and mean relative discount."""
    lst, paid = F.col("before_prefr_unit_price"), F.col("after_prefr_unit_price")
    return (
        sales.where((lst > 0) & (paid > 0))
        .groupBy("brandname")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(paid < lst).alias("discounted_lines"),
            F.avg((lst - paid) / lst).alias("avg_discount"),
        )
    )


def brand_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per brand and month.

    Every given line counts; pass distinct raw rows to count repeats once.
    Distinct orders are counted after a first aggregation to (brand, month,
    order), so no distinct-value set is held per group.
    """
    lines = sales.where(F.col("sale_ord_tm").isNotNull())
    per_order = lines.groupBy("brandname", month_start("sale_ord_tm").alias("month"), "sale_ord_id").agg(
        F.sum(F.col("sale_qtty") * F.col("after_prefr_unit_price")).alias("revenue"),
        F.sum("sale_qtty").alias("units"),
    )
    return per_order.groupBy("brandname", "month").agg(
        round_half_up(F.sum("revenue"), 2).alias("revenue"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def order_value_summary(sales: DataFrame) -> DataFrame:
    """One row per order: time, lines, units, paid, list and discount.

    Every given line counts; pass distinct raw rows to count repeats once.
    """
    lines = sales
    units = F.col("sale_qtty")
    paid = F.sum(units * F.col("after_prefr_unit_price"))
    listed = F.sum(units * F.col("before_prefr_unit_price"))
    return (
        lines.groupBy("sale_ord_id")
        .agg(
            F.min("sale_ord_tm").alias("order_time"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(units).alias("units"),
            paid.alias("paid_amount"),
            listed.alias("list_amount"),
        )
        .withColumn("discount", F.col("list_amount") - F.col("paid_amount"))
    )


def sales_by_city_level(sales: DataFrame, city: DataFrame) -> DataFrame:
    """Lines, units and revenue by the tier of the buyer's city (NULL: unknown)."""
    tiers = checked_broadcast(city.select("dim_city_id", "city_level").distinct())
    per_city = sales.groupBy("user_site_city_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sale_qtty").alias("units"),
        F.sum(F.col("sale_qtty") * F.col("after_prefr_unit_price")).alias("revenue"),
    )
    return (
        per_city.join(tiers, F.col("user_site_city_id") == F.col("dim_city_id"), "left")
        .groupBy("city_level")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


@F.pandas_udf(StringType())
def nfkc(text: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (Spark has no built-in for it)."""
    return text.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def normalize_brand_names(sales: DataFrame) -> DataFrame:
    """Raw brand spellings, their canonical form and lines per spelling.

    Canonical = NFKC-normalized text (full-width brackets become ASCII),
    trimmed, inner white space collapsed; case kept.  Aggregates to distinct
    spellings first, so normalization runs once per spelling.
    """
    per_raw = (
        sales.where(F.col("brandname").isNotNull())
        .groupBy(F.col("brandname").alias("raw_brand"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    canonical = F.regexp_replace(
        F.regexp_replace(nfkc(F.col("raw_brand")), r"^\s+|\s+$", ""), r"\s+", " "
    )
    return per_raw.select("raw_brand", canonical.alias("canonical_brand"), "lines")


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders by number of lines: how many orders have 1, 2, ... lines.

    Every given line counts; pass distinct raw rows to count repeats once.
    Two aggregations: lines per order, then orders per line count.
    """
    per_order = sales.groupBy("sale_ord_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sale_qtty").alias("units")
    )
    return per_order.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("units").alias("avg_units"),
    )


def bought_together(sales: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Products bought in the same order, with confidence and lift, in both directions.

    A basket is an order's distinct products.  Pairs in fewer than one of
    ``one_in`` baskets are left out.  A product in fewer baskets can't be in
    such a pair, so only lines of frequent products meet in the join; there are
    at most ``one_in`` times the mean basket size of them, however many orders.
    """
    lines = sales.select("sale_ord_id", "item_sku_id").distinct()
    total = sales.select(F.count_distinct("sale_ord_id")).scalar()
    products = lines.groupBy("item_sku_id").agg(F.count(F.lit(1)).alias("held"))
    frequent = lines.join(products.where(F.col("held") * one_in >= total), "item_sku_id")
    a = frequent.select("sale_ord_id", F.col("item_sku_id").alias("a"), F.col("held").alias("held_a"))
    b = frequent.select("sale_ord_id", F.col("item_sku_id").alias("b"), F.col("held").alias("held_b"))
    pairs = (
        a.join(b, "sale_ord_id")
        .where("a < b")
        .groupBy("a", "b", "held_a", "held_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") * one_in >= total)
        .withColumn("lift", F.col("baskets") / F.col("held_a") * total / F.col("held_b"))
    )

    def direction(item: str, other: str) -> F.Column:
        return F.struct(
            F.col(item).alias("item_sku_id"),
            F.col(other).alias("with_sku_id"),
            "baskets",
            (F.col("baskets") / F.col(f"held_{item}")).alias("confidence"),
            "lift",
        )

    return pairs.select(F.inline(F.array(direction("a", "b"), direction("b", "a"))))
