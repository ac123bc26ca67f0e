"""Streaming jobs over a table delivered as several files, with restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.operators import behaviour
from basketlens.plans import inputs
from basketlens.sources.files import ARRIVAL_COLUMNS, with_arrival_order
from basketlens.streaming import jobs
from basketlens.streaming.sources import BatchLog, run_to_end, table_stream
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """The sf0.01 clickstream re-delivered as four files in stored order.

    (The odd-rows folder stores rows in no time order at all, so rows there
    arrive weeks late, beyond the three days the stream allows.)
    """
    root = str(tmp_path_factory.mktemp("delivery"))
    raw = with_arrival_order(inputs.read_table(spark, data_dir("sf0.01"), "shop_events"))
    pos = raw.withColumn("_pos", F.row_number().over(Window.orderBy(*ARRIVAL_COLUMNS)))
    n = pos.count()
    for i in range(4):
        part = pos.where((F.col("_pos") > i * n // 4) & (F.col("_pos") <= (i + 1) * n // 4))
        part.drop("_pos", *ARRIVAL_COLUMNS).coalesce(1).write.parquet(f"{root}/staging{i}")
        src = [f for f in os.listdir(f"{root}/staging{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{root}/files", exist_ok=True)
        os.rename(f"{root}/staging{i}/{src}", f"{root}/files/part{i}.parquet")
        os.utime(f"{root}/files/part{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    return f"{root}/files"


def test_archive_survives_stop_and_restart(spark, delivered, tmp_dir):
    table, aside, ckpt = f"{tmp_dir}/t", f"{tmp_dir}/q", f"{tmp_dir}/c"
    # First run takes one file per trigger and is stopped after the first batch.
    stream = table_stream(spark, delivered, max_files_per_trigger=1)
    archive, quarantine = jobs.start_event_archive(stream, table, aside, ckpt, trigger={"processingTime": "1 second"})
    while archive.lastProgress is None or quarantine.lastProgress is None:
        archive.awaitTermination(1)
    archive.stop()
    quarantine.stop()
    # Restart from the checkpoints and run until the backlog is consumed, twice.
    for _ in range(2):
        a, q = jobs.start_event_archive(table_stream(spark, delivered, max_files_per_trigger=1), table, aside, ckpt)
        run_to_end(a)
        run_to_end(q)
    raw = spark.read.parquet(delivered)
    from basketlens.operators.upkeep import split_shop_events

    good, bad = split_shop_events(raw)
    assert_same_rows(spark.read.parquet(table).select(*good.columns).collect(), good.collect())
    assert spark.read.parquet(aside).count() == bad.count()


def test_dedupe_drops_copies_across_batches(spark, delivered, tmp_dir):
    out = f"{tmp_dir}/clean"
    run_to_end(jobs.start_dedupe_events(table_stream(spark, delivered, 1), out, f"{tmp_dir}/c"))
    expected = spark.read.parquet(delivered).distinct()
    assert_same_rows(spark.read.parquet(out).collect(), expected.collect())


def test_hourly_revenue_counts_late_rows(spark, delivered, tmp_dir):
    log = BatchLog(f"{tmp_dir}/log")
    run_to_end(jobs.start_hourly_revenue(table_stream(spark, delivered, 1), log, f"{tmp_dir}/c"))
    got = log.latest(spark, ["window_start"]).collect()
    events = inputs.type_shop_events(spark.read.parquet(delivered))
    expected = (
        events.where(behaviour.is_purchase() & F.col("event_time").isNotNull())
        .groupBy(F.date_trunc("hour", "event_time").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    )
    assert_same_rows(got, expected.collect(), digits=6)


def test_brand_counts_and_daily_rate_final_state(spark, delivered, tmp_dir):
    run_to_end(jobs.start_brand_purchase_counts(table_stream(spark, delivered, 1), f"{tmp_dir}/b", f"{tmp_dir}/cb"))
    counts = spark.read.parquet(f"{tmp_dir}/b")
    events = inputs.type_shop_events(spark.read.parquet(delivered))
    top = counts.orderBy(F.desc("purchases"), "brand").limit(5).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in behaviour.top_brands_by_purchases(events).collect()]
    run_to_end(jobs.start_daily_purchase_rate(table_stream(spark, delivered, 1), f"{tmp_dir}/d", f"{tmp_dir}/cd"))
    rates = jobs.daily_rate_from_counts(spark.read.parquet(f"{tmp_dir}/d")).select("event_date", "purchase_rate")
    batch = behaviour.daily_purchase_rate(events, "2019-10-01", "2019-12-31")
    assert_same_rows(rates.where(F.col("event_date") <= "2019-12-31").collect(), batch.collect())


def test_velocity_alerts_on_made_up_bursts(spark, tmp_dir):
    from basketlens.operators.prepare import PAYMENT_COLUMNS

    # Made-up payments: customer a pays three times in ten minutes, and the
    # third payment of b arrives in a later file (late) but still counts.
    rows1 = [("t1", "a", "2024-01-01 10:00:00"), ("t2", "a", "2024-01-01 10:04:00"),
             ("t3", "a", "2024-01-01 10:10:00"), ("t3", "a", "2024-01-01 10:10:00"),
             ("u1", "b", "2024-01-02 09:00:00"), ("u2", "b", "2024-01-02 09:05:00"),
             ("v1", "c", "2024-01-09 12:00:00")]
    rows2 = [("u0", "b", "2024-01-02 08:58:00"), ("t4", "a", "2024-01-01 10:11:00")]
    schema = ", ".join(f"{c} string" for c in PAYMENT_COLUMNS)

    def frame(rows):
        return spark.createDataFrame(
            [(i, c, "10", d) + (None,) * 12 for i, c, d in rows], schema
        )

    frame(rows1).coalesce(1).write.parquet(f"{tmp_dir}/in/f1")
    frame(rows2).coalesce(1).write.parquet(f"{tmp_dir}/in/f2")
    log = BatchLog(f"{tmp_dir}/alerts")
    stream = spark.readStream.schema(frame(rows1).schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True).parquet(f"{tmp_dir}/in")
    run_to_end(jobs.start_fraud_velocity_alerts(stream.distinct(), log, f"{tmp_dir}/c"))
    got = sorted((r[0], r[1].strftime("%H:%M"), r[2]) for r in log.latest(spark, ["customer_id", "alert_time"]).collect())
    assert got == [("a", "10:10", 3), ("a", "10:11", 3), ("b", "09:05", 3)]


def test_velocity_alerts_equal_a_count_over_all_payments(spark, tmp_dir):
    import datetime as dt
    import random

    from basketlens.operators.prepare import PAYMENT_COLUMNS

    # Made-up payments: ids that come again at other times, copies, windows that
    # end on a payment, and rows that arrive a week after later ones.
    rng, start = random.Random(5), dt.datetime(2024, 3, 1)
    times = [start + dt.timedelta(days=8 * rng.randrange(2), seconds=300 * rng.randrange(24)) for _ in range(240)]
    rows = [(f"t{rng.randrange(90)}", rng.choice("abc"), t) for t in times]
    rows += rows[:20]
    rows.sort(key=lambda r: (r[2].day < 5) == (r[1] == "a"))
    schema = ", ".join(f"{c} string" for c in PAYMENT_COLUMNS)
    for i in range(4):
        part = [(t, c, "10", str(at)) + (None,) * 12 for t, c, at in rows[i * 65 : i * 65 + 65]]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{tmp_dir}/in/f{i}")
        log = BatchLog(f"{tmp_dir}/alerts")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(f"{tmp_dir}/in")
        run_to_end(jobs.start_fraud_velocity_alerts(stream, log, f"{tmp_dir}/c"))
    expected = []
    for c, at in {(c, at) for _, c, at in rows}:
        paid = {t for t, who, when in rows if who == c and at - dt.timedelta(minutes=10) <= when <= at}
        expected += [(c, at, len(paid))] * (len(paid) >= 3)
    assert expected
    assert_same_rows(log.latest(spark, ["customer_id", "alert_time"]).collect(), expected)


def test_session_windows_equal_batch_sessions(spark, delivered, tmp_dir):
    from basketlens.operators import sessions

    run_to_end(jobs.start_session_windows(table_stream(spark, delivered, 1), f"{tmp_dir}/closed", f"{tmp_dir}/c"))
    closed = spark.read.parquet(f"{tmp_dir}/closed").collect()
    still_open = jobs.open_sessions(spark, f"{tmp_dir}/c").collect()
    assert closed and still_open
    batch = sessions.sessionize(inputs.type_shop_events(spark.read.parquet(delivered).distinct())).drop("purchases")
    assert_same_rows(closed + still_open, batch.collect())


def test_hourly_revenue_resumes_after_stop(spark, delivered, tmp_dir):
    log = BatchLog(f"{tmp_dir}/log")
    first = jobs.start_hourly_revenue(
        table_stream(spark, delivered, 1), log, f"{tmp_dir}/c", trigger={"processingTime": "1 second"}
    )
    while first.lastProgress is None:
        first.awaitTermination(1)
    first.stop()
    run_to_end(jobs.start_hourly_revenue(table_stream(spark, delivered, 1), log, f"{tmp_dir}/c"))
    events = inputs.type_shop_events(spark.read.parquet(delivered))
    expected = (
        events.where(behaviour.is_purchase() & F.col("event_time").isNotNull())
        .groupBy(F.date_trunc("hour", "event_time").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    )
    assert_same_rows(log.latest(spark, ["window_start"]).collect(), expected.collect(), digits=6)
