"""Approximate reports over the clickstream and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import approx
from basketlens.plans import inputs


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shoppers per day."""
    return approx.approx_daily_unique_users(inputs.shop_events(spark, data_dir))


def approx_distinct_customers_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per payment method and month."""
    return approx.approx_distinct_customers_by_method(inputs.payments(spark, data_dir))


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate purchase price quantiles per top-level category."""
    return approx.approx_price_quantiles_by_category(inputs.shop_events(spark, data_dir))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than about half a percent of all views."""
    return approx.heavy_hitter_products(inputs.shop_events(spark, data_dir))
