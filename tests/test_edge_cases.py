"""Small hand-made tables with boundary values, NULLs, bad text and ties."""

from __future__ import annotations

import datetime as dt

import pytest

from basketlens.operators import behaviour, fraud, prepare, sales
from tests.helpers import assert_same_rows

# All rows below are made up for the tests.
EVENTS = [
    # event_time, event_type, brand, price, user_id
    ("2019-11-11 08:00:00 UTC", "view", "acme", "10.00", 1),
    ("2019-11-12 09:15:00 UTC", "purchase", "acme", "200.50", 1),
    ("2019-11-12 09:45:00 UTC", "purchase", None, "20.25", 2),
    ("2019-11-12 23:59:59 UTC", "cart", "bolt", "5.00", 2),
    ("2019-11-12 23:59:59 UTC", "purchase", "bolt", "x", 3),
    ("2019-11-17 10:00:00 UTC", "purchase", "acme", "13.00", 4),
    ("2019-11-17 11:00:00 UTC", None, "bolt", "1.00", 5),
    ("2019-11-18 00:00:00 UTC", "remove_from_cart", "acme", "1.00", 5),
    ("2019-11-30 12:00:00 UTC", "view", "bolt", "1.00", 1),
    ("2019/11/12 09:30", "Purchase", "acme", " 7.5 ", 6),
]


@pytest.fixture()
def events(spark):
    rows = [(t, e, 1, 2, "a.b", b, p, u, "s") for t, e, b, p, u in EVENTS]
    schema = (
        "event_time string, event_type string, product_id bigint, category_id bigint, "
        "category_code string, brand string, price string, user_id bigint, user_session string"
    )
    return prepare.type_shop_events(spark.createDataFrame(rows, schema))


def test_top_brands_skip_null_brand(events):
    assert_same_rows(behaviour.top_brands_by_purchases(events).collect(), [("acme", 2), ("bolt", 1)])


def test_rfm_scores(events):
    got = behaviour.rfm_scores(events).select("user_id", "recency", "frequency", "monetary", "score").collect()
    assert_same_rows(
        got,
        [(1, 1, 1, 200.5, 300.5), (2, 19, 1, 20.25, 102.25), (3, 19, 1, None, None), (4, 14, 1, 13.0, 100.0)],
    )


def test_rfm_segments_boundary_and_null_tier(events):
    got = behaviour.rfm_segment_counts(events).collect()
    assert [tuple(r) for r in got] == [(None, 1), ("一般挽留用户", 1), ("一般用户", 1), ("重要价值用户", 1)]


def test_hourly_revenue_bad_price_gives_null(events):
    assert [tuple(r) for r in behaviour.hourly_purchase_revenue(events).collect()] == [(9, 220.75), (23, None)]


def test_daily_rate_counts_null_types(events):
    got = behaviour.daily_purchase_rate(events).collect()
    assert [tuple(r) for r in got] == [(dt.date(2019, 11, 12), 0.75), (dt.date(2019, 11, 17), 0.5)]


def test_funnel_counts_keep_case_variants(events):
    assert_same_rows(
        behaviour.event_funnel_counts(events).collect(),
        [("cart", 1), ("purchase", 4), ("view", 2), ("Purchase", 1)],
    )


def test_recency_of_purchase_is_textbook(events):
    got = behaviour.user_recency_of_purchase(events).collect()
    assert_same_rows(
        got,
        [
            (1, dt.date(2019, 11, 12), 19),
            (2, dt.date(2019, 11, 12), 19),
            (3, dt.date(2019, 11, 12), 19),
            (4, dt.date(2019, 11, 17), 14),
        ],
    )


SALES = [
    # brandname, sale_qtty, after_prefr_unit_price, user_site_province_id
    ("A", "1", "10.00", "13"),
    ("A", "1", "10.00", "13"),
    ("A", "2", "40.00", "13"),
    ("B", "3", "0", "13"),
    ("B", "1", "5.50", "1"),
    (None, "2", "4.00", "1"),
    ("C", "2.5", "x", "7"),
    ("C", "1", "0", "99"),
]
CITY = [("7", "河南"), ("13", "山东"), ("13", "山东"), ("1", "北京")]


@pytest.fixture()
def sales_frames(spark):
    s_rows = [(1, "2019-06-01 00:00:00", 1, "item", b, q, p, p, prov, None) for b, q, p, prov in SALES]
    s_schema = (
        "sale_ord_id bigint, sale_ord_tm string, item_sku_id bigint, item_name string, brandname string, "
        "sale_qtty string, before_prefr_unit_price string, after_prefr_unit_price string, "
        "user_site_province_id string, user_site_city_id string"
    )
    c_rows = [(f"c{i}", "city", pid, name, "1") for i, (pid, name) in enumerate(CITY)]
    c_schema = "dim_city_id string, dim_city_name string, dim_province_id string, dim_province_name string, city_level string"
    return (
        prepare.type_order_lines(spark.createDataFrame(s_rows, s_schema)),
        prepare.type_city_levels(spark.createDataFrame(c_rows, c_schema)),
    )


def test_brand_avg_price(sales_frames):
    s, _ = sales_frames
    assert_same_rows(sales.brand_avg_price(s).collect(), [("A", 20.0), ("B", 5.5), (None, 4.0)])


def test_brand_price_stats(sales_frames):
    s, _ = sales_frames
    assert_same_rows(
        sales.brand_price_stats(s).collect(),
        [("A", 10.0, 40.0, 10.0), ("B", 5.5, 5.5, 5.5), (None, 4.0, 4.0, 4.0)],
    )


def test_brand_sales_share(sales_frames):
    s, _ = sales_frames
    got = sales.brand_sales_share(s).collect()
    assert_same_rows(got, [("A", 4.0, 29.63), ("B", 4.0, 29.63), ("C", 3.5, 25.93), (None, 2.0, 14.81)])
    assert got[-1]["total_sale_qtty"] == 2.0


def test_province_top_brands_repeat_province_rows(sales_frames):
    s, c = sales_frames
    got = sales.province_top_brands(s, c).collect()
    assert [tuple(r) for r in got] == [("A", 8), ("B", 6)]
    once = sales.province_top_brands(s, c, dedupe_city=True).collect()
    assert [tuple(r) for r in once] == [("A", 4), ("B", 3)]


def test_province_sales_ranking(sales_frames):
    s, c = sales_frames
    got = sales.province_sales_ranking(s, c).collect()
    assert [tuple(r) for r in got] == [("山东", 14), ("北京", 3), ("河南", 2)]


def test_drop_first_row_copies(spark):
    rows = [(0, "h", None), (1, "a", 1), (2, "h", None), (3, "h", 2), (4, "a", 1)]
    df = spark.createDataFrame(rows, "pos int, x string, y int")
    got = prepare.drop_first_row_copies(df.select("x", "y", "pos"), ["pos"]).collect()
    assert sorted(r["pos"] for r in got) == [1, 3, 4]


PAYMENTS = [
    ("abc", "c1", "100", "2024-01-01 23:00:00", "card", "toys", "1", "18", "1", "100", "23"),
    ("t2", "c1", "100.01", "2024-01-01 05:00:00", "wallet", "toys", "1", "19", "1", "101", "5"),
    ("t3", "c2", "500", "2024-01-01 06:00:00", "card", "toys", "1", "35", "1", "300", "6"),
    ("t4", "c2", "500", "2024-01-01 10:00:00", "wallet", "toys", "1", "36", "1", "301", "10"),
    ("t5", "c3", "500.01", "2024-01-01 11:00:00", None, "toys", "1", "51", "1", None, "11"),
    ("t6", "c3", "1000.01", "2024-01-01 17:00:00", "wallet", "toys", "1", "52", "1", "1", "17"),
    ("t7", "c4", "20.005", "2024-01-01 18:00:00", "wallet", "home", "1", "100", "1", "1", None),
    ("t8", "c4", None, "2024-01-01 22:00:00", "wallet", "home", "1", "101", "0", "1", "22"),
]


@pytest.fixture()
def raw_payments(spark):
    rows = [
        (i, c, a, d, m, cat, q, age, "town", "mobile", "10.0.0.1", "addr", "addr", f, days, h)
        for i, c, a, d, m, cat, q, age, f, days, h in PAYMENTS
    ]
    schema = ", ".join(f"{c} string" for c in prepare.PAYMENT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_pseudonymize_md5_prefix(raw_payments):
    got = prepare.pseudonymize(raw_payments).where("Customer_ID IS NOT NULL").collect()
    assert got[0]["Transaction_ID"] == "90015098"


def test_transactions_by_age_range(raw_payments):
    got = fraud.transactions_by_age_range(prepare.type_payments(raw_payments)).collect()
    assert [tuple(r) for r in got] == [
        ("0-18", 1, "12.50"),
        ("19-35", 2, "25.00"),
        ("36-51", 2, "25.00"),
        ("52-100", 2, "25.00"),
    ]


def test_fraud_rate_by_account_age(raw_payments):
    got = fraud.fraud_rate_by_account_age(prepare.type_payments(raw_payments)).collect()
    assert [tuple(r) for r in got] == [
        ("0-100", 4, 3, "75.000%"),
        ("101-300", 2, 2, "100.000%"),
        ("301+", 2, 2, "100.000%"),
    ]


def test_top_fraud_amounts_keep_ties_and_round_after(raw_payments):
    got = fraud.top_fraud_amounts_by_category(prepare.type_payments(raw_payments)).collect()
    assert_same_rows(
        got,
        [("toys", 1000.01), ("toys", 500.01), ("toys", 500.0), ("toys", 500.0), ("toys", 100.01), ("home", 20.01)],
    )


def test_fraud_time_slots_null_hour(raw_payments):
    got = fraud.fraud_by_time_slot(prepare.type_payments(raw_payments)).collect()
    assert_same_rows(got, [("23-5", 2), ("6-10", 2), ("11-17", 2), ("18-22", 1)])


def test_preferred_payment_ties_and_null_winner(raw_payments):
    got = fraud.preferred_payment_by_amount(prepare.type_payments(raw_payments)).collect()
    assert [tuple(r) for r in got] == [("0-100", "card", 1), ("101-500", "wallet", 2), ("1000up", "wallet", 2)]


def test_integer_part_and_decimal_text(spark):
    from basketlens.functions import decimal_text, integer_part

    df = spark.createDataFrame(
        [(" 12.7 ",), ("-1.5",), ("1e2",), ("1,299.00",), ("n/a",), (None,), ("99999999999",)], "s string"
    )
    got = df.select(decimal_text("s"), integer_part("s")).collect()
    assert [tuple(r) for r in got] == [
        (12.7, 12), (-1.5, -1), (None, None), (None, None), (None, None), (None, None), (99999999999.0, None)
    ]


def test_event_time_rejects_impossible_dates(spark):
    from basketlens.functions import event_timestamp

    df = spark.createDataFrame([("2019-11-31 10:00:00 UTC",), ("2019-11-30 10:00:00 UTC",), ("N/A",)], "s string")
    got = [r[0] for r in df.select(event_timestamp("s")).collect()]
    assert got == [None, dt.datetime(2019, 11, 30, 10, 0), None]


def test_half_up_rounding(spark):
    from basketlens.functions import round_half_up

    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x", 2)).collect()] == [1.01, 2.68, -1.01, None]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_sessions_ignore_session_time_zone(spark, zone):
    from basketlens.operators import sessions

    # Events around the 2019-11-03 daylight-saving change in New York.
    # The hour 01:00-02:00 happens twice there; wall-clock gaps here are 25,
    # 15, 20 and 40 minutes.
    times = ["2019-11-03 01:10:00", "2019-11-03 01:35:00", "2019-11-03 01:50:00", "2019-11-03 02:10:00",
             "2019-11-03 02:50:00"]
    df = spark.createDataFrame([(t, 1) for t in times], "s string, user_id bigint").selectExpr(
        "CAST(s AS TIMESTAMP_NTZ) AS event_time", "CAST(s AS DATE) AS event_date", "'view' AS event_type", "user_id"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [(r.events, str(r.session_start)) for r in sessions.sessionize(df).orderBy("session_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(4, "2019-11-03 01:10:00"), (1, "2019-11-03 02:50:00")]


def test_hour_column_named_trans_hour(raw_payments):
    renamed = raw_payments.withColumnRenamed("Transaction_Hour", "trans_hour")
    got = fraud.fraud_by_time_slot(prepare.type_payments(renamed)).collect()
    assert_same_rows(got, [("23-5", 2), ("6-10", 2), ("11-17", 2), ("18-22", 1)])


def test_top_brands_cut_breaks_ties_by_name(spark):
    # Seven brands, six of them tied on two purchases: the cut keeps names in order.
    rows = [("2019-11-12 10:00:00", "purchase", b, "1", 1) for b in ["g", "f", "e", "d", "c", "b"] for _ in range(2)]
    rows += [("2019-11-12 10:00:00", "purchase", "z", "1", 1)] * 3
    schema = (
        "event_time string, event_type string, product_id bigint, category_id bigint, "
        "category_code string, brand string, price string, user_id bigint, user_session string"
    )
    df = prepare.type_shop_events(
        spark.createDataFrame([(t, e, 1, 2, "a", b, p, u, "s") for t, e, b, p, u in rows], schema)
    )
    got = [tuple(r) for r in behaviour.top_brands_by_purchases(df).collect()]
    assert got == [("z", 3), ("b", 2), ("c", 2), ("d", 2), ("e", 2)]
