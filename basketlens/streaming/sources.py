"""File-stream sources and batch-id-keyed result tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """Stream the Parquet files of a table folder, oldest files first.

    ``path`` may also name a single Parquet file; its folder is then watched
    with a file-name filter.  The schema is taken from the current files.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


class BatchLog:
    """A result table written by ``foreachBatch``, one partition per batch id.

    Rewriting a batch id replaces only that batch's files, so a batch that
    Spark replays after a failure does not duplicate rows.  ``latest`` reads
    the newest version of every key.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        log = spark.read.parquet(self.path)
        data_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
        newest = F.max_by(F.struct(*data_cols), F.col("batch_id"))
        return log.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
