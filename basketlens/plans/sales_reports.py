"""Brand and regional sales reports over ``order_lines`` and ``city_levels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import prepare, sales
from basketlens.plans import inputs
from basketlens.plans.sql_common import ORDER_LINES_TYPED_SQL as _OL


def _half_up(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def brand_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean paid unit price per brand, free lines left out."""
    return sales.brand_avg_price(inputs.order_lines(spark, data_dir))


BRAND_AVG_PRICE_SQL = f"""
WITH s AS ({_OL})
SELECT brandname, {_half_up('avg(after_prefr_unit_price)', 2)} AS avg_price
FROM s WHERE after_prefr_unit_price <> 0 GROUP BY brandname
"""


def brand_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, maximum and minimum paid price per brand."""
    return sales.brand_price_stats(inputs.order_lines(spark, data_dir))


BRAND_PRICE_STATS_SQL = f"""
WITH s AS ({_OL})
SELECT brandname, quantile_disc(after_prefr_unit_price, 0.5) AS median_price,
       max(after_prefr_unit_price) AS max_price, min(after_prefr_unit_price) AS min_price
FROM s WHERE after_prefr_unit_price <> 0 GROUP BY brandname
"""


def brand_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per brand and their percentage of all units."""
    return sales.brand_sales_share(inputs.order_lines(spark, data_dir))


BRAND_SALES_SHARE_SQL = f"""
WITH s AS ({_OL}),
b AS (SELECT brandname, sum(sale_qtty) AS total_sale_qtty FROM s GROUP BY brandname)
SELECT brandname, total_sale_qtty,
       {_half_up('total_sale_qtty / (SELECT sum(sale_qtty) FROM s) * 100', 2)} AS percentage
FROM b ORDER BY total_sale_qtty DESC
"""


def province_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five brands with the most units sold in Shandong (山东)."""
    return sales.province_top_brands(
        inputs.order_lines(spark, data_dir), inputs.city_levels(spark, data_dir)
    )


PROVINCE_TOP_BRANDS_SQL = f"""
WITH s AS ({_OL})
SELECT brandname, CAST(sum(units_int) AS BIGINT) AS total_sales
FROM s JOIN city_levels c ON s.user_site_province_id = c.dim_province_id
WHERE c.dim_province_name = '山东'
GROUP BY brandname ORDER BY total_sales DESC NULLS LAST, brandname ASC NULLS LAST LIMIT 5
"""


def province_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per province name, a line counted once per city row."""
    return sales.province_sales_ranking(
        inputs.order_lines(spark, data_dir), inputs.city_levels(spark, data_dir)
    )


PROVINCE_SALES_RANKING_SQL = f"""
WITH s AS ({_OL})
SELECT c.dim_province_name, CAST(sum(units_int) AS BIGINT) AS total_sales
FROM s JOIN city_levels c ON s.user_site_province_id = c.dim_province_id
GROUP BY c.dim_province_name ORDER BY total_sales DESC
"""


def province_sales_ranking_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per province name, a line counted once per name."""
    return sales.province_sales_ranking(
        inputs.order_lines(spark, data_dir), inputs.city_levels(spark, data_dir), dedupe_city=True
    )


PROVINCE_SALES_RANKING_ONCE_SQL = f"""
WITH s AS ({_OL}),
c AS (SELECT DISTINCT dim_province_id, dim_province_name FROM city_levels)
SELECT c.dim_province_name, CAST(sum(units_int) AS BIGINT) AS total_sales
FROM s JOIN c ON s.user_site_province_id = c.dim_province_id
GROUP BY c.dim_province_name ORDER BY total_sales DESC
"""


def top_brands_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five brands with the most units in every province, lines counted once."""
    return sales.top_brands_per_province(
        inputs.order_lines(spark, data_dir), inputs.city_levels(spark, data_dir)
    )


TOP_BRANDS_PER_PROVINCE_SQL = f"""
WITH s AS ({_OL}),
c AS (SELECT DISTINCT dim_province_id, dim_province_name FROM city_levels),
t AS (SELECT c.dim_province_name, brandname, CAST(sum(units_int) AS BIGINT) AS total_sales
      FROM s JOIN c ON s.user_site_province_id = c.dim_province_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dim_province_name
        ORDER BY total_sales DESC NULLS LAST, brandname ASC NULLS LAST) AS INTEGER) AS brand_rank FROM t)
SELECT dim_province_name, brand_rank, brandname, total_sales FROM r WHERE brand_rank <= 5
"""


def province_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per province name and month, with the month share."""
    return sales.province_monthly_sales(
        inputs.order_lines(spark, data_dir), inputs.city_levels(spark, data_dir)
    )


PROVINCE_MONTHLY_SALES_SQL = f"""
WITH s AS ({_OL}),
c AS (SELECT DISTINCT dim_province_id, dim_province_name FROM city_levels),
t AS (SELECT c.dim_province_name, date_trunc('month', sale_ord_tm)::DATE AS month,
             CAST(sum(units_int) AS BIGINT) AS total_sales
      FROM s JOIN c ON s.user_site_province_id = c.dim_province_id
      WHERE sale_ord_tm IS NOT NULL GROUP BY 1, 2)
SELECT dim_province_name, month, total_sales,
       total_sales::DOUBLE / sum(total_sales) OVER (PARTITION BY month) AS month_share
FROM t
"""


def brand_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average discount off list price per brand and share of discounted lines."""
    return sales.brand_discount_depth(inputs.order_lines(spark, data_dir))


BRAND_DISCOUNT_DEPTH_SQL = f"""
WITH s AS ({_OL})
SELECT brandname, count(*) AS lines,
       count(*) FILTER (WHERE after_prefr_unit_price < before_prefr_unit_price) AS discounted_lines,
       avg((before_prefr_unit_price - after_prefr_unit_price) / before_prefr_unit_price) AS avg_discount
FROM s WHERE before_prefr_unit_price > 0 AND after_prefr_unit_price > 0 GROUP BY brandname
"""


def brand_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders per brand and month."""
    return sales.brand_monthly_revenue(inputs.order_lines(spark, data_dir, distinct=True))


BRAND_MONTHLY_REVENUE_SQL = f"""
WITH s AS ({_OL.replace('FROM order_lines', 'FROM (SELECT DISTINCT * FROM order_lines)')})
SELECT brandname, date_trunc('month', sale_ord_tm)::DATE AS month,
       {_half_up('sum(sale_qtty * after_prefr_unit_price)', 2)} AS revenue,
       sum(sale_qtty) AS units, count(DISTINCT sale_ord_id) AS orders
FROM s WHERE sale_ord_tm IS NOT NULL GROUP BY 1, 2
"""


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per order: lines, units, paid, list and discount."""
    return sales.order_value_summary(inputs.order_lines(spark, data_dir, distinct=True))


ORDER_VALUE_SUMMARY_SQL = f"""
WITH s AS ({_OL.replace('FROM order_lines', 'FROM (SELECT DISTINCT * FROM order_lines)')})
SELECT sale_ord_id, min(sale_ord_tm) AS order_time, count(*) AS lines, sum(sale_qtty) AS units,
       sum(sale_qtty * after_prefr_unit_price) AS paid_amount,
       sum(sale_qtty * before_prefr_unit_price) AS list_amount,
       sum(sale_qtty * before_prefr_unit_price) - sum(sale_qtty * after_prefr_unit_price) AS discount
FROM s GROUP BY sale_ord_id
"""


def sales_by_city_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue by the buyer's city tier."""
    return sales.sales_by_city_level(
        inputs.order_lines(spark, data_dir), inputs.city_levels(spark, data_dir)
    )


SALES_BY_CITY_LEVEL_SQL = f"""
WITH s AS ({_OL}),
c AS (SELECT DISTINCT dim_city_id,
        CASE WHEN regexp_full_match(city_level, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(city_level) AS INTEGER) END AS city_level
      FROM city_levels)
SELECT c.city_level, count(*) AS lines, sum(sale_qtty) AS units,
       sum(sale_qtty * after_prefr_unit_price) AS revenue
FROM s LEFT JOIN c ON s.user_site_city_id = c.dim_city_id GROUP BY c.city_level
"""


def normalize_brand_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw brand spellings with their canonical name and line counts."""
    return sales.normalize_brand_names(inputs.order_lines(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per number of distinct lines, with their mean units."""
    return sales.basket_size_distribution(inputs.order_lines(spark, data_dir, distinct=True))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH s AS ({_OL.replace('FROM order_lines', 'FROM (SELECT DISTINCT * FROM order_lines)')}),
o AS (SELECT sale_ord_id, count(*) AS lines, sum(sale_qtty) AS units FROM s GROUP BY sale_ord_id)
SELECT lines, count(*) AS orders, avg(units) AS avg_units FROM o GROUP BY lines
"""


def drop_first_row_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines without the first stored line and its copies."""
    raw = inputs.raw_table(spark, data_dir, "order_lines", arrival=True)
    order = ["_arrival_file", "_arrival_block", "_arrival_row"]
    return prepare.drop_first_row_copies(raw, order).drop(*order)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy in the same order, for cross-selling."""
    return sales.bought_together(inputs.order_lines(spark, data_dir))


BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT sale_ord_id, item_sku_id FROM order_lines),
n AS (SELECT count(DISTINCT sale_ord_id) AS total FROM l),
i AS (SELECT item_sku_id, count(*) AS held FROM l GROUP BY item_sku_id),
p AS (SELECT a.item_sku_id, b.item_sku_id AS with_sku_id, count(*) AS baskets
      FROM l a JOIN l b ON a.sale_ord_id = b.sale_ord_id AND a.item_sku_id <> b.item_sku_id GROUP BY ALL)
SELECT p.*, baskets / x.held AS confidence, (baskets / x.held) / (y.held / total) AS lift
FROM p JOIN i x ON p.item_sku_id = x.item_sku_id JOIN i y ON p.with_sku_id = y.item_sku_id, n
WHERE 10000 * baskets >= total
"""
