"""Removal of users' events from the stored tables, after a privacy request or to drop a crawler."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans import inputs
from basketlens.plans.loading import write_shop_events
from basketlens.plans.sql_common import SHOP_EVENTS_TYPED_SQL as _EV
from basketlens.sources.workspace import is_written, work_path

CRAWLER = 399977123


def purge_users(spark: SparkSession, table_path: str, quarantine_path: str, user_ids: Iterable[int], run_path: str) -> DataFrame:
    """Remove all rows of ``user_ids`` from the day-partitioned table and the quarantine.

    ``run_path`` names this purge.  Counts and the rows that stay of the
    affected days are written there before any table changes, so a run that
    stopped anywhere is completed by running it again with the same path; once
    it is complete, another run changes nothing.  Days without such rows are
    not rewritten.  Returns event_date (NULL for the quarantine),
    removed_rows and kept_rows of the whole purge.
    """
    counts, kept_days, kept_aside, done = (f"{run_path}/{name}" for name in ("counts", "events", "quarantine", "done"))
    if is_written(spark, done):
        return spark.read.parquet(counts)
    # A NULL user is none of those asked for.
    theirs = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    if not is_written(spark, counts):
        numbers = [F.count_if(theirs).alias("removed_rows"), F.count_if(~theirs).alias("kept_rows")]
        aside = spark.read.parquet(quarantine_path).groupBy(F.lit(None).cast("date").alias("event_date")).agg(*numbers)
        spark.read.parquet(table_path).groupBy("event_date").agg(*numbers).union(aside).write.mode("overwrite").parquet(counts)
    affected = spark.read.parquet(counts).where("removed_rows > 0").select("event_date", "kept_rows").collect()
    days = [row.event_date for row in affected if row.event_date]
    if not is_written(spark, kept_days):
        kept = spark.read.parquet(table_path).where(F.col("event_date").isin(days) & ~theirs)
        kept.write.mode("overwrite").partitionBy("event_date").parquet(kept_days)
    if not is_written(spark, kept_aside):
        spark.read.parquet(quarantine_path).where(~theirs).write.mode("overwrite").parquet(kept_aside)
    schema = spark.read.parquet(table_path).schema
    replace_days(spark.read.schema(schema).parquet(kept_days), table_path)
    for row in affected:
        if row.event_date and not row.kept_rows:
            # Overwriting by partition leaves days without new rows as they are.
            nothing = spark.createDataFrame([], schema).drop("event_date")
            nothing.write.mode("overwrite").parquet(f"{table_path}/event_date={row.event_date.isoformat()}")
    if any(row.event_date is None for row in affected):
        spark.read.parquet(kept_aside).write.mode("overwrite").parquet(quarantine_path)
    spark.range(1).write.mode("overwrite").parquet(done)
    return spark.read.parquet(counts)


def replace_days(rows: DataFrame, table_path: str) -> None:
    """Put ``rows`` in the place of their days in a day-partitioned table."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table_path)


def purge_user_events(spark: SparkSession, data_dir: str, user_ids: Iterable[int] = (CRAWLER,)) -> DataFrame:
    """Load the clickstream into its tables, remove ``user_ids`` from them and report the rows per day."""
    root = work_path(spark, "purge_user_events")
    write_shop_events(inputs.raw_table(spark, data_dir, "shop_events"), f"{root}/events", f"{root}/quarantine")
    return purge_users(spark, f"{root}/events", f"{root}/quarantine", user_ids, f"{root}/purge")


PURGE_USER_EVENTS_SQL = f"""
SELECT CASE WHEN user_id IS NOT NULL THEN event_date END AS event_date,
       count(*) FILTER (WHERE user_id = {CRAWLER}) AS removed_rows,
       count(*) FILTER (WHERE user_id IS DISTINCT FROM {CRAWLER}) AS kept_rows
FROM ({_EV}) ev GROUP BY 1
"""
