"""The streaming jobs.

Every ``start_*`` function builds and starts a query from a stream of raw
rows and returns it; the caller picks the trigger (continuous processing
for production, ``availableNow`` to catch up on a backlog and stop).
Queries resume from their checkpoint folder after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.parsing import (
    event_timestamp,
    instant_wall_clock,
    round_half_up,
    wall_clock_instant,
    wall_clock_micros,
)
from basketlens.operators import upkeep
from basketlens.operators.behaviour import is_purchase
from basketlens.operators.prepare import SHOP_EVENT_COLUMNS, type_payments, type_shop_events
from basketlens.streaming.sources import BatchLog


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def _delay(hours: int) -> str:
    """Watermark delay that still accepts a row exactly ``hours`` late; Spark counts a time at the watermark as late."""
    return f"{hours * 3600 + 60} seconds"


def start_hourly_revenue(
    raw: DataFrame, log: BatchLog, checkpoint: str, lateness: str = "3 days", trigger: dict | None = None
) -> StreamingQuery:
    """Purchases and revenue per one-hour event-time window, late rows included.

    Window state is kept until the watermark (latest event time minus
    ``lateness``) passes the window's end; each batch writes the windows it
    changed (update mode) to ``log``.
    """
    events = (
        type_shop_events(raw)
        .where(F.col("event_time").isNotNull() & is_purchase())
        .withColumn("instant", wall_clock_instant("event_time"))
    )
    agg = (
        events.withWatermark("instant", lateness)
        .groupBy(F.window("instant", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
        .select(instant_wall_clock("w.start").alias("window_start"), "purchases", "revenue")
    )
    return _writer(agg, checkpoint, trigger).outputMode("update").foreachBatch(log.write).start()


def start_brand_purchase_counts(
    raw: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running purchase count per brand; the complete counts replace ``output``."""
    counts = (
        raw.where(is_purchase() & F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _writer(counts, checkpoint, trigger).outputMode("complete").foreachBatch(publish).start()


def start_daily_purchase_rate(
    raw: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running purchases and events per event day (one state row per day)."""
    daily = (
        type_shop_events(raw)
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.count_if(is_purchase()).alias("purchases"), F.count(F.lit(1)).alias("events"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _writer(daily, checkpoint, trigger).outputMode("complete").foreachBatch(publish).start()


def daily_rate_from_counts(counts: DataFrame) -> DataFrame:
    """Final daily purchase rate from the streamed per-day counts."""
    return counts.where(F.col("purchases") > 0).select(
        "event_date",
        "purchases",
        "events",
        round_half_up(F.col("purchases") / F.col("events"), 5).alias("purchase_rate"),
    )


def start_dedupe_events(raw: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the first copy of each distinct row to ``output``; drop re-sent copies.

    Each batch is compared with the rows already written, NULL equal to NULL,
    so no row is too late and a batch that is run again adds nothing twice.
    Only written rows between the batch's first and last event time are read.
    """
    rows = raw.select(*SHOP_EVENT_COLUMNS)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.createDataFrame([], batch.schema).write.mode("ignore").parquet(output)
        first, last = batch.agg(F.min("event_time"), F.max("event_time")).first()
        written = spark.read.schema(batch.schema).parquet(output).where(
            F.col("event_time").isNull() | F.col("event_time").between(F.lit(first), F.lit(last))
        )
        new, old = batch.distinct().alias("new"), written.alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in SHOP_EVENT_COLUMNS]
        new.join(old, same, "left_anti").write.mode("append").parquet(output)

    return _writer(rows, checkpoint, trigger).foreachBatch(append_new).start()


def start_event_archive(
    raw: DataFrame, table: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Typed good rows into a day-partitioned table; unreadable rows aside.

    Two file-sink queries with their own checkpoints: each resumes where it
    stopped, and the sink logs keep every row exactly once per occurrence.
    """
    good = upkeep.shop_event_is_good(raw)
    typed = type_shop_events(raw.where(good))
    archive = (
        _writer(typed, f"{checkpoint}/table", trigger)
        .outputMode("append")
        .format("parquet")
        .partitionBy("event_date")
        .start(table)
    )
    aside = (
        _writer(raw.where(~good), f"{checkpoint}/quarantine", trigger)
        .outputMode("append")
        .format("parquet")
        .start(quarantine)
    )
    return archive, aside


PAYMENT_TIMES = "customer_id string, transaction_id string, transaction_time timestamp_ntz, at long"


def velocity_alerts(payments: DataFrame, batch_id: int, window_minutes: int = 10, min_payments: int = 3) -> DataFrame:
    """Alerts that the payments of batch ``batch_id`` raise or change.

    ``payments`` are rows of customer_id, transaction_id, transaction_time, its
    microseconds ``at`` and batch_id.  Time is cut into slots as long as the
    window, so a window touches its last payment's slot and the one before;
    every payment goes to both slots that it can matter to, and no task has to
    take all payments of a customer.
    """
    span = window_minutes * 60_000_000
    slot = F.floor(F.col("at") / span)
    group = Window.partitionBy("customer_id", "slot")
    busy = (
        payments.withColumn("slot", F.explode(F.array(slot, slot + 1)))
        .withColumns({"payments": F.count(F.lit(1)).over(group), "newest": F.max("batch_id").over(group)})
        .where((F.col("payments") >= min_payments) & (F.col("newest") == batch_id))
    )
    # A payment counts until its window ends or its id comes again.
    again = F.lead("at").over(Window.partitionBy("customer_id", "slot", "transaction_id").orderBy("at"))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("by"))
    changes = busy.withColumn("end", F.least(F.col("at") + span + 1, again)).select(
        "customer_id", "slot", "transaction_time", F.inline(F.array(change(F.col("at"), 1), change(F.col("end"), -1)))
    )
    counted = changes.withColumn("payments_in_window", F.sum("by").over(group.orderBy("at")))
    return (
        counted.where((F.col("by") == 1) & (slot == F.col("slot")) & (F.col("payments_in_window") >= min_payments))
        .select("customer_id", F.col("transaction_time").alias("alert_time"), "payments_in_window")
        .distinct()
    )


def start_fraud_velocity_alerts(
    raw: DataFrame,
    log: BatchLog,
    checkpoint: str,
    window_minutes: int = 10,
    min_payments: int = 3,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Alert on customers with ``min_payments`` distinct payments in a window.

    The customers' payments are kept in a table beside the checkpoint, so a
    payment that arrives late, however late, still raises or raises again the
    alerts it belongs to.  A batch reads only those near its own in time.
    Alerts of a (customer, time) only grow, so the newest row per key in
    ``log`` is the final alert.
    """
    tx = (
        type_payments(raw)
        .where(F.col("transaction_date").isNotNull())
        .select(
            "customer_id",
            "transaction_id",
            F.col("transaction_date").alias("transaction_time"),
            wall_clock_micros("transaction_date").alias("at"),
        )
    )
    kept = f"{checkpoint}/payments"
    reach = 2 * window_minutes * 60_000_000

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{kept}/batch_id={batch_id}")
        payments = spark.read.schema(f"{PAYMENT_TIMES}, batch_id int").parquet(kept)
        own = payments.where(F.col("batch_id") == batch_id)
        first, last = own.agg(F.min("at") - reach, F.max("at") + reach).first()
        near = payments.where((F.col("batch_id") <= batch_id) & F.col("at").between(F.lit(first), F.lit(last)))
        log.write(velocity_alerts(near, batch_id, window_minutes, min_payments), batch_id)

    return _writer(tx, f"{checkpoint}/stream", trigger).foreachBatch(alert).start()


SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"


def start_session_windows(
    raw: DataFrame,
    closed: str,
    checkpoint: str,
    gap_minutes: int = 30,
    lateness_hours: int = 72,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append per-user sessions (gap of at most ``gap_minutes``) to the table ``closed`` as they close.

    A session closes, and is written once, when no row that is up to
    ``lateness_hours`` late could still extend it.  Re-sent copies are dropped
    first.  Until then it is in the stream's state; see ``open_sessions``.
    """
    good = raw.where(upkeep.shop_event_is_good(raw))
    rows = good.select(*SHOP_EVENT_COLUMNS, wall_clock_instant(event_timestamp("event_time")).alias("instant"))
    distinct = rows.withWatermark("instant", _delay(lateness_hours)).dropDuplicatesWithinWatermark(list(SHOP_EVENT_COLUMNS))
    events = distinct.select(F.col("user_id").cast("bigint").alias("user_id"), "instant")
    # Sessions are open at their end; a millisecond more lets in an event exactly one gap later.
    gap = f"{gap_minutes * 60_000 + 1} milliseconds"
    sessions = events.groupBy("user_id", F.session_window("instant", gap).alias("session")).agg(
        F.max("instant").alias("last"), F.count(F.lit(1)).alias("events")
    )
    rows = sessions.select(
        "user_id",
        instant_wall_clock("session.start").alias("session_start"),
        instant_wall_clock("last").alias("session_end"),
        "events",
    )
    return _writer(rows, checkpoint, trigger).outputMode("append").format("parquet").start(closed)


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions that ``start_session_windows`` still holds open after its last batch, as they stand."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    operator = operators.where(F.col("operatorName").startswith("sessionWindow")).first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    return state.select(
        "value.user_id",
        instant_wall_clock("value.session_window.start").alias("session_start"),
        instant_wall_clock("value.max").alias("session_end"),
        F.col("value.count").alias("events"),
    )
