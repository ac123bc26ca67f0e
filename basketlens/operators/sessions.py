"""Sessions, session funnels and arrival lateness over the clickstream.

Per-user ordered work (gaps between consecutive events) is done in chunks of
one user and one hour, so a single very active user is spread over as many
tasks as it has active hours instead of landing in one task.  Only a small
summary per chunk crosses chunk borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.parsing import wall_clock_micros
from basketlens.operators.behaviour import is_purchase

SESSION_GAP_SECONDS = 30 * 60


def sessionize(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, chunk_seconds: int = 3600
) -> DataFrame:
    """Sessions rebuilt from event times: a gap over ``gap_seconds`` starts one.

    Returns one row per session: user_id, session_start, session_end, events
    and purchases.  Every given row counts; pass distinct raw rows to count
    re-sent copies once.  The stored session id is not used.

    Plan: (1) inside each (user, ``chunk_seconds``) chunk, a window marks
    events whose gap to the previous event of the chunk exceeds the limit and
    numbers the chunk's pieces; (2) pieces are aggregated; (3) per user, a
    window over pieces joins a piece to the previous one when the gap across
    the chunk border is within the limit.  Step 3 sees one row per piece: at
    most one per active chunk plus one per session, and a user cannot have
    more sessions than the time span divided by the gap, so it stays small
    even for a user holding a large share of all events.
    """
    base = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    gap = F.lit(gap_seconds * 1_000_000)
    chunk = Window.partitionBy("user_id", "chunk_no").orderBy("t")
    marked = (
        base.select("user_id", "event_time", "event_type")
        .withColumn("t", wall_clock_micros("event_time"))
        .withColumn("chunk_no", F.floor(F.col("t") / (chunk_seconds * 1_000_000)))
        .withColumn("prev_t", F.lag("t").over(chunk))
        .withColumn("new_piece", (F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") > gap)).cast("int"))
        .withColumn("piece", F.sum("new_piece").over(chunk.rowsBetween(Window.unboundedPreceding, 0)))
    )
    pieces = marked.groupBy("user_id", "chunk_no", "piece").agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_purchase()).alias("purchases"),
    )
    per_user = Window.partitionBy("user_id").orderBy("first_t")
    linked = (
        pieces.withColumn("prev_last", F.lag("last_t").over(per_user))
        .withColumn(
            "starts",
            (F.col("prev_last").isNull() | (F.col("first_t") - F.col("prev_last") > gap)).cast("int"),
        )
        .withColumn("session_no", F.sum("starts").over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return linked.groupBy("user_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    ).drop("session_no")


def session_funnel_by_day(events: DataFrame) -> DataFrame:
    """Per session date: sessions that viewed, carted, purchased, carted and bought.

    A session is a non-NULL stored session id; its date is that of its
    earliest readable event.  One aggregation per session, one per date.
    """
    et = F.col("event_type")
    per_session = (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max(F.coalesce(et.contains("view"), F.lit(False)).cast("int")).alias("v"),
            F.max(
                F.coalesce(et.contains("cart") & ~et.contains("remove_from_cart"), F.lit(False)).cast("int")
            ).alias("c"),
            F.max(is_purchase().cast("int")).alias("p"),
        )
        .where(F.col("first_time").isNotNull())
    )
    return per_session.groupBy(F.to_date("first_time").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("v").cast("bigint").alias("viewing"),
        F.sum("c").cast("bigint").alias("carting"),
        F.sum("p").cast("bigint").alias("purchasing"),
        F.count_if((F.col("c") == 1) & (F.col("p") == 1)).alias("carted_then_bought"),
    )


def late_arrivals_by_day(
    events: DataFrame,
    order_by: tuple[str, ...] = ("_arrival_file", "_arrival_block", "_arrival_row"),
    late_seconds: int = 3600,
    block_rows: int = 1 << 20,
) -> DataFrame:
    """Per event date: rows, rows arriving over an hour after later-timed rows.

    A row's lateness is the latest event time among rows stored before it
    minus its own time (0 if negative).  That is a running maximum over the
    whole table in arrival order, computed in parallel: rows are cut into
    blocks of ``block_rows`` consecutive rows (by file split), each block's
    maximum is found, a prefix maximum over the block summaries (one row per
    block) gives each block's carried-in maximum, and a window inside each
    block finishes the running maximum.
    """
    file_col, block_col, row_col = order_by
    rows = events.select(file_col, block_col, row_col, "event_time", "event_date").withColumn(
        "t", wall_clock_micros("event_time")
    )
    # The increasing id holds the task number above bit 33 and the row's
    # position within the task below it.
    rows = rows.withColumn("block", F.floor((F.col(row_col).bitwiseAND(F.lit((1 << 33) - 1))) / block_rows))
    block_key = [file_col, block_col, "block"]
    summary = rows.groupBy(*block_key).agg(F.max("t").alias("block_max"))
    ordered = Window.orderBy(*block_key).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*block_key, F.max("block_max").over(ordered).alias("carried_max"))
    inside = Window.partitionBy(*block_key).orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    with_prev = rows.join(carried, block_key).withColumn(
        "prev_max", F.greatest(F.col("carried_max"), F.max("t").over(inside))
    )
    lateness = F.greatest(F.col("prev_max") - F.col("t"), F.lit(0)) / 1_000_000
    return (
        with_prev.where(F.col("event_date").isNotNull())
        .withColumn("lateness", F.coalesce(lateness, F.lit(0)).cast("bigint"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lateness") > late_seconds).alias("late_rows"),
            F.max("lateness").alias("max_lateness_seconds"),
        )
    )
