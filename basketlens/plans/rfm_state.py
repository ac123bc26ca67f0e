"""A per-user RFM table kept current by merging slices of new events.

A merge aggregates only its slice to the three RFM totals per user (latest
event date, purchase count, purchase spend) and adds them to the table.
Reading combines the totals of all slices by max, sum and sum and derives
scores and tiers, so they always equal a full recomputation over every merged
event.

Each slice is a partition of its own.  One that is complete is skipped by a
rerun, one that a merge left unfinished is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import behaviour
from basketlens.plans import inputs
from basketlens.plans.behaviour_reports import RFM_SCORES_SQL
from basketlens.plans.loading import in_slices
from basketlens.sources.workspace import is_written, work_path


class RfmTable:
    """RFM totals per user and merged slice under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def merge(self, slice_name: str | int, events: DataFrame) -> bool:
        """Merge the typed events of a slice; False if it was merged before."""
        part = f"{self.path}/slice={slice_name}"
        if is_written(self.spark, part):
            return False
        behaviour.rfm_totals(events).write.mode("overwrite").parquet(part)
        return True

    def totals(self) -> DataFrame:
        return self.spark.read.parquet(self.path).groupBy("user_id").agg(
            F.max("last_date").alias("last_date"),
            F.sum("frequency").alias("frequency"),
            F.sum("spend").alias("spend"),
        )

    def scores(self, as_of: str | dt.date = "2019-12-01") -> DataFrame:
        return behaviour.rfm_from_totals(self.totals(), as_of)


def rfm_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores read from a table into which the clickstream was merged slice by slice."""
    table = RfmTable(spark, work_path(spark, "rfm_scores_upsert"))
    for i, rows in enumerate(in_slices(inputs.raw_table(spark, data_dir, "shop_events", arrival=True))):
        table.merge(i, inputs.type_shop_events(rows))
    return table.scores()


# After every slice is merged the table equals a full recomputation.
RFM_SCORES_UPSERT_SQL = RFM_SCORES_SQL
