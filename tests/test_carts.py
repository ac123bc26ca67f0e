"""Cart streams over several batches with late rows and a restart, and removal of users from stored tables.

All events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from basketlens.operators.prepare import SHOP_EVENT_COLUMNS
from basketlens.operators.products import also_viewed_products, brand_demand_forecast
from basketlens.plans import purge
from basketlens.plans.loading import write_shop_events
from basketlens.streaming import carts
from basketlens.streaming.sources import run_to_end, table_stream

SCHEMA = ", ".join(f"{c} {'long' if c in ('product_id', 'category_id', 'user_id') else 'string'}" for c in SHOP_EVENT_COLUMNS)
START = dt.datetime(2024, 5, 1)


def event(time, kind, product=1, user=1, session="s"):
    text = time if isinstance(time, str) else (START + dt.timedelta(hours=time)).strftime("%Y-%m-%d %H:%M:%S UTC")
    return (text, kind, product, 0, "a.b", "b", "1.0", user, session)


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, start, tables, root):
    run_to_end(start(table_stream(spark, f"{root}/in", max_files_per_trigger=1), tables, f"{root}/checkpoint"))
    return sorted(tuple(r) for r in tables.read(spark).collect())


def test_reminders_fall_due_and_are_withdrawn(spark, tmp_dir):
    tables, at = carts.reminder_tables(f"{tmp_dir}/tables"), lambda h: START + dt.timedelta(hours=h)
    add_file(spark, f"{tmp_dir}/in", [event(1, "view"), event("N/A", "cart")])
    assert stream(spark, carts.start_cart_reminders, tables, tmp_dir) == []
    add_file(spark, f"{tmp_dir}/in", [event(2, "cart"), event(3, "cart", 2), event(4, "cart", 3), event(4, "purchase", 3), event(20, "view")])
    assert stream(spark, carts.start_cart_reminders, tables, tmp_dir) == []
    add_file(spark, f"{tmp_dir}/in", [event(27, "view")])
    assert stream(spark, carts.start_cart_reminders, tables, tmp_dir) == [(1, 1, at(2)), (1, 2, at(3))]
    # Late rows: a removal just 24 hours after the cart event, a cart event of a day without reminders.
    add_file(spark, f"{tmp_dir}/in", [event(26, "remove_from_cart"), event(-30, "cart", 9), event(2, "cart")])
    assert stream(spark, carts.start_cart_reminders, tables, tmp_dir) == [(1, 2, at(3)), (1, 9, at(-30))]


@pytest.mark.parametrize("start,make,whole", [
    (carts.start_cart_reminders, carts.reminder_tables, lambda e, clock: carts.due_reminders(e, clock)),
    (carts.start_cart_to_purchase, carts.wait_tables, lambda e, clock: carts.purchases_with_carts(e)),
])
def test_batches_end_like_one_table(spark, tmp_dir, start, make, whole):
    draw = random.Random(5)
    kinds = ["cart", "cart", "purchase", "remove_from_cart", "view", None]
    rows = [event(draw.randrange(3600) / 6 + draw.choice([0, 0, -60]), draw.choice(kinds), draw.randrange(4), draw.randrange(3)) for _ in range(500)]
    tables = make(f"{tmp_dir}/tables")
    for i in range(0, 500, 100):
        add_file(spark, f"{tmp_dir}/in", rows[i : i + 120])  # the last rows come again
        got = stream(spark, start, tables, tmp_dir)
    kind = F.coalesce("event_type", F.lit(""))
    events = spark.createDataFrame(rows, SCHEMA).select(
        "user_id", "product_id", F.to_timestamp_ntz(F.substring("event_time", 1, 19)).alias("time"), (kind == "cart").alias("carted"),
        (kind == "purchase").alias("bought"), kind.isin("purchase", "remove_from_cart").alias("ended"),
    )
    clock = events.agg(F.max("time")).first()[0]
    assert got == sorted(tuple(r) for r in whole(events.where("carted or ended"), clock).collect()) and len(got) > 20


def test_a_stopped_purge_is_completed(spark, tmp_dir, monkeypatch):
    rows = [event(h, "view", user=7 if h % 5 == 0 or h > 95 else h % 3) for h in range(120)]
    rows += [event("N/A", "view", user=7), event("N/A", "cart", user=1), event("N/A", "cart", user=1)]
    tables = f"{tmp_dir}/events", f"{tmp_dir}/quarantine"
    write_shop_events(spark.createDataFrame(rows, SCHEMA), *tables)
    replace = purge.replace_days

    def stop_after_one_day(kept, table):
        replace(kept.where(F.col("event_date") == "2024-05-02"), table)
        raise KeyboardInterrupt

    monkeypatch.setattr(purge, "replace_days", stop_after_one_day)
    with pytest.raises(KeyboardInterrupt):
        purge.purge_users(spark, *tables, [7, 99], f"{tmp_dir}/run")
    monkeypatch.setattr(purge, "replace_days", replace)
    report = purge.purge_users(spark, *tables, [7, 99], f"{tmp_dir}/run").collect()
    assert purge.purge_users(spark, *tables, [7, 99], f"{tmp_dir}/run").collect() == report
    counts = {str(r.event_date): (r.removed_rows, r.kept_rows) for r in report}
    assert counts["2024-05-05"] == (24, 0) and counts["None"] == (1, 2) and sum(map(sum, counts.values())) == len(rows)
    left = [spark.read.parquet(t).groupBy("user_id").count().collect() for t in tables]
    users = [r[7] for r in rows if r[7] != 7]
    assert {r.user_id: r["count"] for r in left[0]} == {u: users.count(u) - 2 * (u == 1) for u in set(users)}
    assert [tuple(r) for r in left[1]] == [(1, 2)]


def test_parts_of_a_large_session_find_all_pairs(spark):
    draw = random.Random(6)
    views = [event(1, "view", draw.randrange(40), 1 + i % 60, f"s{int(6 * draw.random() ** 3)}") for i in range(300)]
    views += [event(1, "view", None or 1, 5, None), event(1, "cart", 77, 5, "s1")]
    events = spark.createDataFrame(views, SCHEMA)
    whole, dealt = (sorted(tuple(r) for r in also_viewed_products(events, part=p).collect()) for p in (1000, 7))
    assert whole == dealt and len(whole) > 100


def test_forecast_takes_the_span_that_served_best(spark):
    cutoff = dt.date(2024, 6, 3)
    # After one very good week the mean of eight weeks is closest; b sells from the cutoff on only.
    sold = {w: 50.0 if w == -5 else 10.0 + w * (w >= 0) for w in range(-20, 4)}
    rows = [("a", cutoff + dt.timedelta(days=7 * w), units) for w, units in sold.items()] + [("b", cutoff, 3.0), (None, cutoff, 1.0)]
    got = brand_demand_forecast(spark.createDataFrame(rows, "brand string, date date, units double"), cutoff).collect()
    assert [(r.brand, r.forecast_units) for r in got] == [("a", 15.0)] * 4
    assert sorted((r.week_start, r.actual_units) for r in got) == [(cutoff + dt.timedelta(days=7 * w), sold[w]) for w in range(4)]
