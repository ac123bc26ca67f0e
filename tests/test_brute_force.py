"""Queries without an exact SQL statement, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pandas as pd
import pytest

from basketlens.operators import sessions
from basketlens.plans import approx_reports, behaviour_reports, sales_reports
from tests.conftest import data_dir


def test_sessionize_matches_python_on_made_up_rows(spark):
    t0 = dt.datetime(2019, 11, 10, 23, 50)
    minutes = [0, 10, 40, 71, 72, 150, 180, 210, 240]  # gaps: 10, 30, 31, 1, 78, 30, 30, 30
    rows = [(t0 + dt.timedelta(minutes=m), "view", 1) for m in minutes]
    rows += [(t0, "purchase", 2), (t0 + dt.timedelta(minutes=30), "view", 2)]
    df = spark.createDataFrame(rows, "event_time timestamp_ntz, event_type string, user_id bigint")
    df = df.withColumn("event_date", df.event_time.cast("date"))
    got = sorted(tuple(r) for r in sessions.sessionize(df).collect())
    assert got == [
        (1, t0, t0 + dt.timedelta(minutes=40), 3, 0),
        (1, t0 + dt.timedelta(minutes=71), t0 + dt.timedelta(minutes=72), 2, 0),
        (1, t0 + dt.timedelta(minutes=150), t0 + dt.timedelta(minutes=240), 4, 0),
        (2, t0, t0 + dt.timedelta(minutes=30), 2, 1),
    ]


def _late_arrivals_python(pdf: pd.DataFrame) -> dict:
    ts = pd.to_datetime(pdf["event_time"].str.slice(0, 19), format="%Y-%m-%d %H:%M:%S", errors="coerce")
    running = pd.Series(ts).astype("int64").where(ts.notna()).shift(1).cummax().ffill()
    lateness = ((running - ts.astype("int64")) / 1e9).where(ts.notna()).clip(lower=0).fillna(0)
    out = {}
    for day, group in pd.DataFrame({"d": ts.dt.date, "l": lateness})[ts.notna()].groupby("d"):
        out[day] = (len(group), int((group["l"] > 3600).sum()), int(group["l"].max()))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_match_python(spark, folder):
    pdf = pd.read_parquet(f"{data_dir(folder)}/shop_events.parquet", columns=["event_time"])
    expected = _late_arrivals_python(pdf)
    got = {r["event_date"]: (r["rows"], r["late_rows"], r["max_lateness_seconds"])
           for r in behaviour_reports.late_arrivals_by_day(spark, data_dir(folder)).collect()}
    assert got == expected


def test_late_arrivals_small_blocks_match_one_block(spark):
    from basketlens.operators.prepare import type_shop_events
    from basketlens.plans import inputs

    raw = inputs.raw_table(spark, data_dir("sf0.01"), "shop_events", arrival=True)
    typed = type_shop_events(raw)
    small = sessions.late_arrivals_by_day(typed, block_rows=997).collect()
    big = sessions.late_arrivals_by_day(typed).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, big))


def test_approx_daily_users_within_bound(spark, duck):
    got = {r[0]: r[1] for r in approx_reports.approx_daily_unique_users(spark, data_dir("sf0.01")).collect()}
    exact = dict(duck("sf0.01").execute(
        "SELECT CAST(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) d, count(DISTINCT user_id) "
        "FROM shop_events WHERE user_id IS NOT NULL GROUP BY 1 HAVING d IS NOT NULL"
    ).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.08 * exact[d] for d in exact)


def test_approx_customers_by_method_within_bound(spark, duck):
    from basketlens.plans.sql_common import PAYMENTS_TYPED_SQL

    got = {(r[0], r[1]): (r[2], r[3]) for r in
           approx_reports.approx_distinct_customers_by_method(spark, data_dir("sf0.01")).collect()}
    exact = {(m, mo): (n, c) for m, mo, n, c in duck("sf0.01").execute(
        f"SELECT payment_method, date_trunc('month', transaction_date)::DATE, count(*), count(DISTINCT customer_id) "
        f"FROM ({PAYMENTS_TYPED_SQL}) t WHERE transaction_date IS NOT NULL GROUP BY 1, 2"
    ).fetchall()}
    assert got.keys() == exact.keys()
    for k, (n, c) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - c) <= 0.05 * c


def test_heavy_hitters_bounds(spark, duck):
    got = {r[0]: r[1] for r in approx_reports.approx_heavy_hitter_products(spark, data_dir("sf0.01")).collect()}
    con = duck("sf0.01")
    n = con.execute("SELECT count(*) FROM shop_events WHERE event_type = 'view'").fetchone()[0]
    exact = dict(con.execute(
        "SELECT product_id, count(*) FROM shop_events WHERE event_type = 'view' GROUP BY 1").fetchall())
    for p, c in exact.items():
        if c > 0.005 * n:
            assert p in got
        if c <= 0.004 * n:
            assert p not in got
    for p, c in got.items():
        assert exact[p] - 0.001 * n <= c <= exact[p] + 0.001 * n


def test_price_quantiles_rank_bounds(spark, duck):
    from basketlens.plans.sql_common import SHOP_EVENTS_TYPED_SQL

    got = {r[0]: r for r in approx_reports.approx_price_quantiles_by_category(spark, data_dir("sf0.01")).collect()}
    prices = duck("sf0.01").execute(
        f"SELECT split_part(category_code, '.', 1), price FROM ({SHOP_EVENTS_TYPED_SQL}) e "
        "WHERE coalesce(contains(event_type, 'purchase'), false) AND price IS NOT NULL AND category_code IS NOT NULL"
    ).fetchall()
    by_cat: dict[str, list[float]] = {}
    for c, p in prices:
        by_cat.setdefault(c, []).append(p)
    assert got.keys() == by_cat.keys()
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["purchases"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n + 1e-9


def test_normalized_brand_names_follow_nfkc(spark, duck):
    got = {r[0]: (r[1], r[2]) for r in sales_reports.normalize_brand_names(spark, data_dir("odd")).collect()}
    counts = dict(duck("odd").execute(
        "SELECT brandname, count(*) FROM order_lines WHERE brandname IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == counts.keys()
    for raw, (canonical, lines) in got.items():
        assert lines == counts[raw]
        assert canonical == " ".join(unicodedata.normalize("NFKC", raw).split())
    full = [r for r in got if "（" in r]
    assert full and all("(" in got[r][0] for r in full)


def test_session_chunk_size_does_not_change_sessions(spark):
    from basketlens.plans import inputs

    events = inputs.shop_events(spark, data_dir("sf0.01"), distinct=True)
    fine = sessions.sessionize(events, chunk_seconds=60).collect()
    coarse = sessions.sessionize(events, chunk_seconds=7 * 86400).collect()
    assert sorted(map(tuple, fine)) == sorted(map(tuple, coarse))


def _records(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(
        (tuple(None if pd.isna(v) else v for v in row) for row in pdf.itertuples(index=False)), key=repr
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drop_first_row_copies_matches_pandas(spark, folder):
    pdf = pd.read_parquet(f"{data_dir(folder)}/order_lines.parquet")
    first = pdf.iloc[0]
    same = pdf.apply(lambda r: all((pd.isna(a) and pd.isna(b)) or a == b for a, b in zip(r, first)), axis=1)
    expected = _records(pdf[~same])
    got = sales_reports.drop_first_row_copies(spark, data_dir(folder)).toPandas()
    assert _records(got) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_keeps_last_stored_row_per_id(spark, folder):
    from basketlens.plans import loading

    pdf = pd.read_parquet(f"{data_dir(folder)}/payments.parquet")
    expected = _records(pdf.drop_duplicates("Transaction_ID", keep="last"))
    got = loading.upsert_payments(spark, data_dir(folder)).toPandas()[list(pdf.columns)]
    assert _records(got) == expected


def test_late_arrivals_across_several_files(spark, tmp_dir):
    """Stored order runs over files in name order, then rows within a file."""
    import os

    from basketlens.operators.prepare import type_shop_events
    from basketlens.sources.files import with_arrival_order

    pdf = pd.read_parquet(f"{data_dir('sf0.01')}/shop_events.parquet")
    parts = [pdf.iloc[i * 10000 : (i + 1) * 10000] for i in range(3)]
    os.makedirs(f"{tmp_dir}/events")
    for i, part in enumerate(parts):
        part.to_parquet(f"{tmp_dir}/events/part{i}.parquet", index=False, row_group_size=3000)
    events = type_shop_events(with_arrival_order(spark.read.parquet(f"{tmp_dir}/events")))
    got = {r["event_date"]: (r["rows"], r["late_rows"], r["max_lateness_seconds"])
           for r in sessions.late_arrivals_by_day(events, block_rows=2500).collect()}
    assert got == _late_arrivals_python(pdf[["event_time"]])
