"""Product and shopper reports over a folder of tables, each ``f(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import credit, products
from basketlens.operators.sales import normalize_brand_names
from basketlens.plans import inputs
from basketlens.plans.sql_common import SHOP_EVENTS_TYPED_SQL as _EV
from basketlens.sources.workspace import work_path


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product page, the ten others most often viewed in the same sessions."""
    return products.also_viewed_products(inputs.shop_events(spark, data_dir))


ALSO_VIEWED_PRODUCTS_SQL = """
WITH heavy AS (SELECT user_id FROM shop_events GROUP BY user_id HAVING count(*) > 0.02 * (SELECT count(*) FROM shop_events)),
v AS (SELECT DISTINCT user_session, product_id FROM shop_events
      WHERE event_type = 'view' AND user_session IS NOT NULL AND user_id NOT IN (FROM heavy)),
s AS (SELECT product_id, count(*) AS sessions FROM v GROUP BY product_id),
p AS (SELECT a.product_id, b.product_id AS other, count(*) AS shared FROM v a JOIN v b USING (user_session)
      WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, row_number() OVER (PARTITION BY p.product_id ORDER BY shared DESC, sessions, other) AS other_rank,
       other AS other_product_id, shared AS shared_sessions
FROM p JOIN s ON s.product_id = other QUALIFY other_rank <= 10
"""


def category_purchase_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many purchases each product category deserves credit for, by what would be lost without it."""
    return credit.category_purchase_credit(inputs.shop_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each product kept its price, with the purchases in each."""
    return products.product_price_history(inputs.shop_events(spark, data_dir, distinct=True))


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH ev AS (SELECT * FROM ({_EV.replace('FROM shop_events', 'FROM (SELECT DISTINCT * FROM shop_events)')}) WHERE event_time IS NOT NULL),
t AS (SELECT product_id, event_time, min(price) AS price FROM ev WHERE price > 0 GROUP BY ALL),
c AS (SELECT * FROM t QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_time)),
h AS (SELECT product_id, event_time AS valid_from, lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to, price FROM c)
SELECT h.*, (SELECT count(*) FROM ev WHERE ev.product_id = h.product_id AND contains(event_type, 'purchase')
             AND event_time >= valid_from AND (valid_to IS NULL OR event_time < valid_to)) AS purchases
FROM h
"""


def brand_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2019, 11, 3)) -> DataFrame:
    """Forecast and sold units per brand for the four weeks from ``cutoff`` on."""
    lines = inputs.order_lines(spark, data_dir, distinct=True)
    names = normalize_brand_names(lines).select(F.col("raw_brand").alias("brandname"), F.col("canonical_brand").alias("brand"))
    dated = lines.where(F.col("sale_ord_tm").isNotNull()).join(names, "brandname")
    return products.brand_demand_forecast(
        dated.select("brand", F.to_date("sale_ord_tm").alias("date"), F.col("sale_qtty").alias("units")), cutoff
    )


def store_shopper_sketches(events: DataFrame, table_path: str) -> None:
    """Write the sketches of the dates in ``events``; those of other dates in the table stay."""
    sketches = products.daily_shopper_sketches(events)
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table_path)


def active_shoppers_by_range(spark: SparkSession, data_dir: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """About how many shoppers were active in date ranges, from a stored sketch per date.

    By default the 7 and the 30 days that end on every date with events.
    """
    path = work_path(spark, "active_shoppers_by_range")
    store_shopper_sketches(inputs.shop_events(spark, data_dir), path)
    sketches = spark.read.schema("users binary, event_date date").parquet(path)
    if ranges is None:
        spans = F.explode(F.array(F.lit(7), F.lit(30))).alias("days")
        wanted = sketches.select("event_date", spans).select(F.date_sub("event_date", F.col("days") - 1).alias("start_date"), F.col("event_date").alias("end_date"))
    else:
        wanted = spark.createDataFrame(ranges, "start_date date, end_date date")
    return products.shoppers_in_ranges(sketches, wanted)
