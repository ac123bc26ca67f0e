"""Makers behind the brands: one maker trades under several names, in Latin and in Chinese script."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.parsing import month_start
from basketlens.operators.behaviour import is_purchase
from basketlens.operators.sales import nfkc, normalize_brand_names


def _names(text: str) -> Column:
    """The names in a brand, comparable: in and before brackets, normal form, lower case, without blanks."""
    plain = F.lower(F.regexp_replace(nfkc(F.col(text)), r"\s+", ""))
    return F.array_distinct(F.filter(F.split(plain, "[()]"), lambda name: name != ""))


def brand_makers(brands: DataFrame, register: DataFrame) -> DataFrame:
    """(brand, maker_id) for each of the distinct ``brands`` and the makers it fits.

    ``register`` lists the names of every maker.  Makers can share a name, so of
    those with a name of the brand only the ones with most of its names fit:
    for a brand with a Chinese and a Latin name, a maker registered under both.
    """
    named = brands.where(F.col("brand").isNotNull()).select("brand", F.explode(_names("brand")).alias("name"))
    makers = register.where(F.col("name").isNotNull()).select("maker_id", F.explode(_names("name")).alias("name")).distinct()
    fits = named.join(makers, "name").groupBy("brand", "maker_id").agg(F.count(F.lit(1)).alias("names"))
    most = F.max("names").over(Window.partitionBy("brand"))
    return fits.withColumn("most", most).where("names = most").select("brand", "maker_id")


def brand_entity_resolution(events: DataFrame, sales: DataFrame, register: DataFrame) -> DataFrame:
    """Link clickstream brands to the sales brand spellings of the same maker.

    Sales brands are Chinese names with an optional Latin name in brackets;
    clickstream brands are Latin names.  Two brands are linked if a maker of
    the ``register`` fits both, under whatever names, or if they share their
    Latin name and the register doesn't know one of them.  Each side is reduced
    to its distinct spellings first.  One row per linked pair: brand,
    sales_brand, canonical_brand, maker_id (the smallest that fits both, else
    NULL), match_key (the Latin name that both carry, else NULL), events, lines.
    """
    click = events.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("events"))
    spellings = normalize_brand_names(sales).withColumnRenamed("raw_brand", "sales_brand")
    click_makers = brand_makers(click, register)
    sales_makers = brand_makers(spellings.select(F.col("sales_brand").alias("brand")), register).withColumnRenamed("brand", "sales_brand")
    by_maker = click_makers.join(sales_makers, "maker_id").groupBy("brand", "sales_brand").agg(F.min("maker_id").alias("maker_id"))

    latin = F.lower(F.trim(F.regexp_extract("canonical_brand", r"\(([^)]*)\)", 1)))
    click = click.withColumn("click_key", F.lower(F.trim("brand")))
    spellings = spellings.withColumn("sales_key", latin)
    same_name = click.where("click_key != ''").join(spellings, F.col("click_key") == F.col("sales_key")).select("brand", "sales_brand")
    known = same_name.join(click_makers, "brand", "left_semi").join(sales_makers, "sales_brand", "left_semi")
    by_name = same_name.join(known, ["brand", "sales_brand"], "left_anti").withColumn("maker_id", F.lit(None).cast("bigint"))
    return (
        by_maker.union(by_name)
        .join(click, "brand")
        .join(spellings, "sales_brand")
        .select(
            "brand", "sales_brand", "canonical_brand", "maker_id",
            F.when(F.col("click_key") == F.col("sales_key"), F.col("click_key")).alias("match_key"), "events", "lines",
        )
    )


def maker_interest_and_sales(events: DataFrame, sales: DataFrame, register: DataFrame) -> DataFrame:
    """Per maker and month: views and purchases in the clickstream beside the units of the sales lines.

    A brand that fits several makers counts for each of them.  Both sides are
    summed per brand and month before they meet the makers.  Rows without a
    readable time are left out, and quantities that can't be read add nothing.
    """
    clicks = events.where("brand is not null and event_time is not null").groupBy("brand", month_start("event_time").alias("month")).agg(
        F.count_if(F.col("event_type") == "view").alias("views"), F.count_if(is_purchase()).alias("purchases")
    )
    sold = sales.where("brandname is not null and sale_ord_tm is not null").groupBy(
        F.col("brandname").alias("brand"), month_start("sale_ord_tm").alias("month")
    ).agg(F.sum("sale_qtty").alias("units_sold"))
    sides = [side.join(brand_makers(side.select("brand").distinct(), register), "brand").drop("brand") for side in (clicks, sold)]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    return both.groupBy("maker_id", "month").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("views", "purchases", "units_sold")))
