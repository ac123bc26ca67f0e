"""Readers for the shop's input files and tables, and report sinks."""

from basketlens.sources.files import (
    read_city_csv,
    read_clickstream_csv,
    read_payments_csv,
    read_sales_tsv,
    read_table,
    with_arrival_order,
)
from basketlens.sources.sinks import CatalogSink, JdbcSink, PathSink, ReportSink
from basketlens.sources.workspace import work_path

__all__ = [
    "CatalogSink",
    "JdbcSink",
    "PathSink",
    "ReportSink",
    "read_city_csv",
    "read_clickstream_csv",
    "read_payments_csv",
    "read_sales_tsv",
    "read_table",
    "with_arrival_order",
    "work_path",
]
