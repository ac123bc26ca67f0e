"""Rows at the edge of a window or a limit, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from basketlens.operators import fraud, upkeep
from basketlens.operators.prepare import SHOP_EVENT_COLUMNS, cast_columns
from basketlens.plans.loading import load_event_days
from basketlens.sources.sinks import PathSink
from basketlens.streaming import jobs
from basketlens.streaming.sources import run_to_end, table_stream

EVENT_SCHEMA = ", ".join(f"{c} string" for c in SHOP_EVENT_COLUMNS)


def events(spark, *rows):
    """Made-up clickstream rows of (time, user)."""
    values = {"event_type": "view", "product_id": "1", "price": "1.00", "user_session": "s"}
    rows = [{**values, "event_time": t, "user_id": u} for t, u in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in SHOP_EVENT_COLUMNS) for r in rows], EVENT_SCHEMA)


def test_payment_velocity_leaves_no_rounding_residue(spark):
    start = dt.datetime(2024, 1, 2)
    rows = [(str(i), "c", start + dt.timedelta(hours=8 * i), 0.1 * (i % 3 + 1)) for i in range(9)]
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date timestamp_ntz, transaction_amount double")
    got = {r.transaction_id: r for r in fraud.customer_payment_velocity(tx).collect()}
    for i, (key, _, at, _) in enumerate(rows):
        near = [r for r in rows[:i] if at - r[2] <= dt.timedelta(hours=24)]
        assert got[key].payments_24h == len(near) + 1
        assert got[key].prior_amount_24h == round(sum(r[3] for r in near), 2)


def test_payment_velocity_with_huge_amounts(spark):
    """Made-up amounts: 10^15 is summed, 10^30 adds nothing."""
    rows = [(str(i), "c", dt.datetime(2024, 1, 2, i), amount) for i, amount in enumerate((1e15, 1e30, None, 2.5))]
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date timestamp_ntz, transaction_amount double")
    got = {r.transaction_id: (r.payments_24h, r.prior_amount_24h) for r in fraud.customer_payment_velocity(tx).collect()}
    assert got == {"0": (1, 0.0), "1": (2, 1e15), "2": (3, 1e15), "3": (4, 1e15)}


def test_whole_number_casts_keep_the_integer_part(spark):
    df = spark.createDataFrame([("12.7", "x"), ("-3", "4.5")], "a string, b string")
    assert [tuple(r) for r in cast_columns(df, {"a": "int", "b": "double"}).collect()] == [(12, None), (-3, 4.5)]


def test_reloading_an_emptied_day_leaves_no_rows(spark, tmp_dir):
    days = [dt.date(2019, 10, 1), dt.date(2019, 10, 2)]
    first, second = "2019-10-01 10:00:00 UTC", "2019-10-02 10:00:00 UTC"
    load_event_days(events(spark, (first, "1"), (second, "2")), f"{tmp_dir}/t", days)
    load_event_days(events(spark, (second, "2")), f"{tmp_dir}/t", days, reload=True)
    assert [str(r.event_date) for r in spark.read.parquet(f"{tmp_dir}/t").collect()] == ["2019-10-02"]


def test_unreadable_user_ids_are_set_aside(spark):
    good, bad = upkeep.split_shop_events(events(spark, ("2019-10-01 10:00:00 UTC", "7"), ("2019-10-01 10:00:00 UTC", "x")))
    assert (good.count(), [r.user_id for r in bad.collect()]) == (1, ["x"])


def test_sinks_report_other_errors_as_they_are(spark, tmp_dir):
    twice = spark.sql("select 1 as a, 2 as a")
    with pytest.raises(AnalysisException):
        PathSink(tmp_dir).create(twice, "r")


def test_copies_after_a_stop_and_rows_exactly_at_the_limit(spark, tmp_dir):
    """Each file is a batch of its own; the last ones repeat a row and are exactly 72 hours late."""
    late, now = "2019-10-01 10:00:00 UTC", "2019-10-04 10:00:00 UTC"
    batches = [[(now, "1")], [(now, "2"), (None, "9")], [(late, "3")], [(now, "1"), (late, "3"), (None, "9")]]

    def run():
        stream = table_stream(spark, f"{tmp_dir}/in", 1)
        run_to_end(jobs.start_dedupe_events(stream, f"{tmp_dir}/out", f"{tmp_dir}/c1"))
        run_to_end(jobs.start_session_windows(table_stream(spark, f"{tmp_dir}/in", 1), f"{tmp_dir}/closed", f"{tmp_dir}/c2"))

    for batch in batches:
        events(spark, *batch).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        run()
    assert sorted(r.user_id for r in spark.read.parquet(f"{tmp_dir}/out").collect()) == ["1", "2", "3", "9"]
    closed = spark.read.schema(jobs.SESSION_SCHEMA).parquet(f"{tmp_dir}/closed").collect()
    assert sorted((r.user_id, r.events) for r in closed + jobs.open_sessions(spark, f"{tmp_dir}/c2").collect()) == [(1, 1), (2, 1), (3, 1)]


def test_sessions_are_written_once_when_no_late_row_can_extend_them(spark, tmp_dir):
    """Each file is a batch of its own, with a restart before it; users 1 and 2 come back after exactly 30 minutes and later."""
    day = "2019-10-0"
    batches = [
        [(f"{day}1 10:00:00", "1"), (f"{day}1 11:00:01", "1"), (f"{day}1 10:00:00", "2")],
        [(f"{day}4 10:29:00", "3"), (f"{day}1 10:30:00", "1")],
        [(f"{day}4 12:00:00", "3"), (f"{day}1 10:30:00", "2")],
        [(f"{day}9 12:00:00", "3")],
    ]
    closed = []
    for batch in batches:
        events(spark, *batch).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        run_to_end(jobs.start_session_windows(table_stream(spark, f"{tmp_dir}/in", 1), f"{tmp_dir}/closed", f"{tmp_dir}/c"))
        rows = spark.read.schema(jobs.SESSION_SCHEMA).parquet(f"{tmp_dir}/closed").collect()
        closed.append(sorted((r.user_id, r.session_start.strftime("%d %H:%M"), r.session_end.strftime("%d %H:%M"), r.events) for r in rows))
    early = [(1, "01 10:00", "01 10:30", 2), (1, "01 11:00", "01 11:00", 1), (2, "01 10:00", "01 10:30", 2)]
    assert closed == [[], [], early, [*early, (3, "04 10:29", "04 10:29", 1), (3, "04 12:00", "04 12:00", 1)]]
    assert [(r.user_id, r.events) for r in jobs.open_sessions(spark, f"{tmp_dir}/c").collect()] == [(3, 1)]


def test_rows_far_behind_the_latest_event_are_passed_on(spark, tmp_dir):
    """Each file is a batch of its own; one has a wrong time far in the future, the last ones are weeks behind."""
    old, now, wrong = "2019-09-01 10:00:00 UTC", "2019-10-04 10:00:00 UTC", "2091-10-04 10:00:00 UTC"
    for batch in ([(now, "1"), (None, "9")], [(wrong, "2"), (None, "9")], [(old, "3"), (now, "4")], [(old, "3"), (old, None)]):
        events(spark, *batch).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        run_to_end(jobs.start_dedupe_events(table_stream(spark, f"{tmp_dir}/in", 1), f"{tmp_dir}/out", f"{tmp_dir}/c"))
    got = sorted((str(r.event_time), str(r.user_id)) for r in spark.read.parquet(f"{tmp_dir}/out").collect())
    assert got == sorted([(now, "1"), ("None", "9"), (wrong, "2"), (old, "3"), (now, "4"), (old, "None")])
