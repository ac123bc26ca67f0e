"""Written intermediate tables and stable row locators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.workspace import work_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and return it read back.

    Cuts the lineage: a lost executor only repeats reads of the written files.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand rows with long texts to Python in batches of ``rows`` for steps that run inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(table: DataFrame) -> DataFrame:
    """``table`` if it is a plain read of Parquet files, else a written copy."""
    try:
        table.select("_metadata.row_index")
        return table
    except AnalysisException:
        return materialize(table, "stored")


def located(table: DataFrame) -> DataFrame:
    """``table`` as two columns: ``row`` (all its columns) and ``at``.

    ``at`` is the file and position a row is stored at, so it tells repeated
    rows apart and is the same on every read of a ``stored`` table.
    """
    at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("pos"))
    table = stored(table)
    return table.select(F.struct(*_columns(table)).alias("row"), at.alias("at"))


def _columns(table: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in table.columns]
