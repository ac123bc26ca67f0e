"""Reports on the makers behind the brands, each ``f(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import makers
from basketlens.plans import inputs
from basketlens.sources.sinks import PathSink, ReportSink
from basketlens.sources.workspace import work_path


def brand_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream brands linked to the sales brand spellings of the same maker."""
    register = inputs.raw_table(spark, data_dir, "brand_register")
    return makers.brand_entity_resolution(inputs.shop_events(spark, data_dir), inputs.order_lines(spark, data_dir), register)


def maker_interest_and_sales(spark: SparkSession, data_dir: str, sink: ReportSink | None = None) -> DataFrame:
    """What shoppers viewed and bought of every maker in each month beside what was sold, published as a report table."""
    register = inputs.raw_table(spark, data_dir, "brand_register")
    report = makers.maker_interest_and_sales(inputs.shop_events(spark, data_dir), inputs.order_lines(spark, data_dir), register)
    sink = sink or PathSink(work_path(spark, "maker-reports"))
    sink.refresh(report, "maker_interest_and_sales")
    return sink.read(spark, "maker_interest_and_sales")
