"""What becomes of cart events: reminders of forgotten ones, and the wait until the purchase.

Both jobs keep the events that matter in a table by event day.  A batch adds
its own and then rewrites the results of those days only that its rows can
change, late rows included.  A result that a late row disproves so disappears
with the next version of its day.  Every write replaces a folder named by
batch or day, so a batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.parsing import event_timestamp, wall_clock_micros
from basketlens.operators.behaviour import is_purchase

DAY = dt.timedelta(days=1)
SECOND = 1_000_000


def due_reminders(events: DataFrame, clock: dt.datetime, hours: int = 24) -> DataFrame:
    """Cart events followed by no cart, purchase or removal of the product within ``hours``, up to ``clock``.

    ``events`` are rows of user_id, product_id, time, carted and ended.
    """
    at_once = events.groupBy("user_id", "product_id", "time").agg(F.max("carted").alias("carted"), F.max("ended").alias("ended"))
    following = F.lead("time").over(Window.partitionBy("user_id", "product_id").orderBy("time"))
    due = F.col("time") + F.expr(f"INTERVAL {hours} HOURS")
    return (
        at_once.withColumn("following", following)
        .where(F.col("carted") & ~F.col("ended") & (due <= F.lit(clock)) & (F.col("following").isNull() | (F.col("following") > due)))
        .select("user_id", "product_id", F.col("time").alias("cart_time"))
    )


def purchases_with_carts(events: DataFrame, hours: int = 168) -> DataFrame:
    """Every purchase time with the latest cart event of the product in the ``hours`` up to it, if any."""
    at_once = events.groupBy("user_id", "product_id", "time").agg(F.max("carted").alias("carted"), F.max("bought").alias("bought"))
    so_far = Window.partitionBy("user_id", "product_id").orderBy("time")
    carted = F.last(F.when(F.col("carted"), F.col("time")), ignorenulls=True).over(so_far)
    wait = F.floor((wall_clock_micros("time") - wall_clock_micros("carted_at")) / SECOND)
    in_reach = wait <= hours * 3600
    return at_once.withColumn("carted_at", carted).where("bought").select(
        "user_id", "product_id", F.col("time").alias("purchase_time"),
        F.when(in_reach, F.col("carted_at")).alias("cart_time"), F.when(in_reach, wait).alias("wait_seconds"),
    )


class DayResults:
    """Events by day, the latest time seen, and results (of ``schema``) by the day of ``time_col``."""

    EVENTS = "user_id long, product_id long, time timestamp_ntz, carted boolean, bought boolean, ended boolean, day date, batch_id int"

    def __init__(self, path: str, schema: str, time_col: str):
        self.events, self.clock, self.results = f"{path}/events", f"{path}/clock", f"{path}/results"
        self.schema, self.time_col = schema, time_col

    def add(self, rows: DataFrame, latest: dt.datetime, batch_id: int) -> tuple[set[dt.date], dt.datetime | None, dt.datetime]:
        """Keep a batch's events; their days, and the latest time before it and with it."""
        spark = rows.sparkSession
        rows.withColumn("day", F.to_date("time")).write.mode("overwrite").partitionBy("day").parquet(f"{self.events}/batch_id={batch_id}")
        spark.createDataFrame([(latest,)], "latest timestamp_ntz").write.mode("overwrite").parquet(f"{self.clock}/batch_id={batch_id}")
        seen = spark.read.parquet(self.clock)
        before = seen.where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        return self.days(spark, F.col("batch_id") == batch_id), before, max(latest, before or latest)

    def days(self, spark: SparkSession, condition: Column) -> set[dt.date]:
        events = spark.read.schema(self.EVENTS).parquet(self.events)
        return {row.day for row in events.where(condition).select("day").distinct().collect()}

    def events_near(self, spark: SparkSession, days: set[dt.date], before: int, after: int, until: int) -> DataFrame:
        """Events of batches up to ``until`` on ``days`` and so many days before and after each."""
        wanted = {d + k * DAY for d in days for k in range(-before, after + 1)}
        events = spark.read.schema(self.EVENTS).parquet(self.events)
        return events.where(F.col("day").isin(list(wanted)) & (F.col("batch_id") <= until))

    def replace(self, found: DataFrame, days: set[dt.date]) -> None:
        """Write the results of ``days``; an empty row for each makes sure that old ones go."""
        empty = found.sparkSession.createDataFrame([(d,) for d in days], "day date")
        rows = found.withColumn("day", F.to_date(self.time_col)).where(F.col("day").isin(list(days)))
        rows = rows.unionByName(empty, allowMissingColumns=True)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.results)

    def read(self, spark: SparkSession) -> DataFrame:
        """The results as they stand after the last batch."""
        nothing = spark.createDataFrame([], f"{self.schema}, day date")
        nothing.write.mode("ignore").partitionBy("day").parquet(self.results)
        return spark.read.schema(nothing.schema).parquet(self.results).where(F.col(self.time_col).isNotNull()).drop("day")


def reminder_tables(path: str) -> DayResults:
    return DayResults(path, "user_id long, product_id long, cart_time timestamp_ntz", "cart_time")


def wait_tables(path: str) -> DayResults:
    columns = "user_id long, product_id long, purchase_time timestamp_ntz, cart_time timestamp_ntz, wait_seconds long"
    return DayResults(path, columns, "purchase_time")


def _start(raw: DataFrame, tables: DayResults, checkpoint: str, trigger: dict | None, update) -> StreamingQuery:
    """Hand the readable cart, purchase and removal events of every batch to ``update``."""
    bought, carted = F.coalesce(is_purchase(), F.lit(False)), F.coalesce(F.col("event_type") == "cart", F.lit(False))
    removed = F.coalesce(F.col("event_type").contains("remove_from_cart"), F.lit(False))
    rows = raw.select(
        "user_id", "product_id", event_timestamp("event_time").alias("time"), carted.alias("carted"), bought.alias("bought"), (bought | removed).alias("ended")
    ).where(F.col("time").isNotNull())

    def run(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("time")).first()[0]
        if latest is not None:
            own = batch.where("user_id is not null and product_id is not null and (carted or ended)").distinct()
            update(batch.sparkSession, batch_id, *tables.add(own, latest, batch_id))

    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).foreachBatch(run).start()


def start_cart_reminders(raw: DataFrame, tables: DayResults, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Remind of products left in the cart for 24 hours; withdraw reminders that late rows disprove.

    A row changes reminders of its own day and the one before.  As time goes
    on, carts of the days just passed fall due.
    """

    def update(spark: SparkSession, batch_id: int, days: set[dt.date], before: dt.datetime | None, clock: dt.datetime) -> None:
        changed = days | {d - DAY for d in days}
        if before and clock > before:
            changed |= tables.days(spark, F.col("day").between((before - DAY).date(), (clock - DAY).date()))
        if changed:
            tables.replace(due_reminders(tables.events_near(spark, changed, 0, 1, batch_id), clock), changed)

    return _start(raw, tables, checkpoint, trigger, update)


def start_cart_to_purchase(raw: DataFrame, tables: DayResults, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Match purchases to the cart event before them, at most seven days earlier; late rows correct a match."""

    def update(spark: SparkSession, batch_id: int, days: set[dt.date], before: dt.datetime | None, clock: dt.datetime) -> None:
        changed = {d + k * DAY for d in days for k in range(8)}
        if changed:
            tables.replace(purchases_with_carts(tables.events_near(spark, changed, 7, 0, batch_id)), changed)

    return _start(raw, tables, checkpoint, trigger, update)
