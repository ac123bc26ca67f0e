"""Streaming jobs run over a folder of tables until the backlog is consumed.

Each entry point streams one stored table in file order with an
``availableNow`` trigger, lets the query finish, and returns the final
content of its result table.  Output and checkpoints go to a fresh folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans.sql_common import PAYMENTS_TYPED_SQL as _TX
from basketlens.plans.sql_common import SHOP_EVENTS_TYPED_SQL as _EV
from basketlens.streaming import carts, jobs
from basketlens.streaming.sources import BatchLog, run_to_end, table_stream
from basketlens.sources.workspace import work_path


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, f"{data_dir.rstrip('/')}/shop_events.parquet")


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per hour window, from the clickstream as a stream."""
    root = work_path(spark, "stream_hourly_revenue")
    log = BatchLog(f"{root}/updates")
    run_to_end(jobs.start_hourly_revenue(_events(spark, data_dir), log, f"{root}/checkpoint"))
    return log.latest(spark, ["window_start"]).select("window_start", "purchases", "revenue")


def stream_brand_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running purchase counts per brand after the whole clickstream streamed."""
    root = work_path(spark, "stream_brand_purchase_counts")
    run_to_end(jobs.start_brand_purchase_counts(_events(spark, data_dir), f"{root}/counts", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/counts")


def stream_daily_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchase rate from streamed per-day counts."""
    root = work_path(spark, "stream_daily_purchase_rate")
    run_to_end(jobs.start_daily_purchase_rate(_events(spark, data_dir), f"{root}/counts", f"{root}/checkpoint"))
    return jobs.daily_rate_from_counts(spark.read.parquet(f"{root}/counts"))


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream rows passed on without re-sent copies."""
    root = work_path(spark, "stream_dedupe_events")
    run_to_end(jobs.start_dedupe_events(_events(spark, data_dir), f"{root}/clean", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/clean")


def stream_event_archive_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clickstream archived by a restartable stream; rows per event day."""
    root = work_path(spark, "stream_event_archive_restart")
    archive, aside = jobs.start_event_archive(
        _events(spark, data_dir), f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint"
    )
    run_to_end(archive)
    run_to_end(aside)
    return spark.read.parquet(f"{root}/table").groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def stream_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions (30-minute gap): those that the stream closed, and those open at its end from a table of their own."""
    root = work_path(spark, "stream_session_windows")
    run_to_end(jobs.start_session_windows(_events(spark, data_dir), f"{root}/closed", f"{root}/checkpoint"))
    jobs.open_sessions(spark, f"{root}/checkpoint").write.mode("overwrite").parquet(f"{root}/open")
    closed, still_open = (spark.read.schema(jobs.SESSION_SCHEMA).parquet(f"{root}/{name}") for name in ("closed", "open"))
    return closed.union(still_open)


def stream_fraud_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with three or more payments within ten minutes, from a stream."""
    root = work_path(spark, "stream_fraud_velocity_alerts")
    log = BatchLog(f"{root}/alerts")
    payments = table_stream(spark, f"{data_dir.rstrip('/')}/payments.parquet")
    run_to_end(jobs.start_fraud_velocity_alerts(payments, log, f"{root}/checkpoint"))
    return log.latest(spark, ["customer_id", "alert_time"])


def stream_cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in the cart for 24 hours, neither bought nor removed."""
    root = work_path(spark, "stream_cart_reminders")
    tables = carts.reminder_tables(f"{root}/tables")
    run_to_end(carts.start_cart_reminders(_events(spark, data_dir), tables, f"{root}/checkpoint"))
    return tables.read(spark)


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the cart event before it and the wait between them."""
    root = work_path(spark, "stream_cart_to_purchase")
    tables = carts.wait_tables(f"{root}/tables")
    run_to_end(carts.start_cart_to_purchase(_events(spark, data_dir), tables, f"{root}/checkpoint"))
    return tables.read(spark)


# DuckDB statements of the final results, over views named like the tables.

STREAM_HOURLY_REVENUE_SQL = f"""
WITH ev AS ({_EV})
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS purchases, sum(price) AS revenue
FROM ev WHERE event_time IS NOT NULL AND coalesce(contains(event_type, 'purchase'), false)
GROUP BY 1
"""

STREAM_BRAND_PURCHASE_COUNTS_SQL = """
SELECT brand, count(*) AS purchases FROM shop_events
WHERE coalesce(contains(event_type, 'purchase'), false) AND brand IS NOT NULL GROUP BY brand
"""

STREAM_DAILY_PURCHASE_RATE_SQL = f"""
WITH ev AS ({_EV}),
d AS (SELECT event_date, count(*) FILTER (WHERE coalesce(contains(event_type, 'purchase'), false)) AS purchases,
             count(*) AS events FROM ev WHERE event_date IS NOT NULL GROUP BY event_date)
SELECT event_date, purchases, events,
       CAST(round(CAST(purchases::DOUBLE / events AS DECIMAL(38,10)), 5) AS DOUBLE) AS purchase_rate
FROM d WHERE purchases > 0
"""

STREAM_DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"

STREAM_EVENT_ARCHIVE_RESTART_SQL = f"""
SELECT event_date, count(*) AS rows FROM ({_EV}) ev
WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY event_date
"""

STREAM_FRAUD_VELOCITY_ALERTS_SQL = f"""
WITH t AS (SELECT DISTINCT customer_id, transaction_id, transaction_date AS tt
           FROM ({_TX.replace('FROM payments', 'FROM (SELECT DISTINCT * FROM payments)')}) x
           WHERE transaction_date IS NOT NULL)
SELECT a.customer_id, a.tt AS alert_time, count(DISTINCT b.transaction_id) AS payments_in_window
FROM (SELECT DISTINCT customer_id, tt FROM t) a
JOIN t b ON a.customer_id = b.customer_id AND b.tt BETWEEN a.tt - INTERVAL 10 MINUTE AND a.tt
GROUP BY 1, 2 HAVING count(DISTINCT b.transaction_id) >= 3
"""

STREAM_SESSION_WINDOWS_SQL = f"""
WITH ev AS (SELECT * FROM ({_EV.replace('FROM shop_events', 'FROM (SELECT DISTINCT * FROM shop_events)')})
            WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                       OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts FROM ev),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM n GROUP BY user_id, sid
"""

STREAM_CART_REMINDERS_SQL = f"""
WITH ev AS (SELECT *, event_type = 'cart' AS carted, contains(event_type, 'purchase') OR contains(event_type, 'remove_from_cart') AS ended
            FROM ({_EV}) WHERE event_time IS NOT NULL)
SELECT DISTINCT user_id, product_id, event_time AS cart_time FROM ev c
WHERE carted AND event_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM ev)
  AND NOT EXISTS (FROM ev n WHERE n.user_id = c.user_id AND n.product_id = c.product_id
                  AND n.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
                  AND (n.ended OR (n.carted AND n.event_time > c.event_time)))
"""

STREAM_CART_TO_PURCHASE_SQL = f"""
WITH ev AS (SELECT * FROM ({_EV}) WHERE event_time IS NOT NULL),
m AS (SELECT p.user_id, p.product_id, p.event_time AS purchase_time, max(c.event_time) AS cart_time
      FROM ev p LEFT JOIN ev c ON c.event_type = 'cart' AND c.user_id = p.user_id AND c.product_id = p.product_id
       AND c.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
      WHERE contains(p.event_type, 'purchase') GROUP BY ALL)
SELECT *, date_diff('second', cart_time, purchase_time) AS wait_seconds FROM m
"""
