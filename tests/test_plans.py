"""Physical plan shape: one scan, pruned columns, no Python in hot paths."""

from __future__ import annotations

import re

import pytest

from basketlens.operators import upkeep
from basketlens.plans import approx_reports, behaviour_reports, fraud_reports, loading, sales_reports
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    df.collect()  # the adaptive plan is final after execution
    return executed_part(df._jdf.queryExecution().executedPlan().toString())


def executed_part(plan: str) -> str:
    """``plan`` with its subqueries, without the initial plans of adaptive parts."""
    kept, skipped_from = [], None
    for line in plan.split("\n"):
        depth = re.search(r"[^ :+-]|$", line).start()
        continued = not depth and bool(kept)  # text values in a plan may hold line breaks
        if skipped_from is not None and (continued or depth >= skipped_from):
            continue
        skipped_from = depth if "== Initial Plan ==" in line else None
        if skipped_from is None:
            kept.append(line)
    return "\n".join(kept)


@pytest.mark.parametrize(
    "query",
    [
        behaviour_reports.top_brands_by_purchases,
        behaviour_reports.rfm_scores,
        behaviour_reports.rfm_segment_counts,
        behaviour_reports.hourly_purchase_revenue,
        behaviour_reports.daily_purchase_rate,
        behaviour_reports.sessionize_events,
        sales_reports.brand_sales_share,
        sales_reports.province_sales_ranking,
        fraud_reports.transactions_by_age_range,
        fraud_reports.customer_payment_velocity,
    ],
)
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rfm_reads_the_clickstream_once(spark):
    plan = plan_of(behaviour_reports.rfm_scores(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1


def test_scan_reads_only_needed_columns(spark):
    df = behaviour_reports.top_brands_by_purchases(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "event_type" in schema and "brand" in schema and "user_session" not in schema


def test_top_n_per_group_limits_before_the_shuffle(spark):
    df = fraud_reports.top_fraud_amounts_by_category(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in plan_of(df)


def test_city_dimension_is_broadcast(spark):
    df = sales_reports.province_top_brands(spark, data_dir("sf0.001"))
    assert "BroadcastHashJoin" in plan_of(df)


def test_day_filter_reaches_the_scan(spark):
    plan = plan_of(behaviour_reports.hourly_purchase_revenue(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(event_time,2019-11-12)" in plan and "LessThan(event_time,2019-11-13)" in plan


def test_broadcast_only_below_the_row_bound(spark):
    from basketlens.operators.prepare import checked_broadcast

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(100000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = plan_of(facts.join(checked_broadcast(small, max_rows=100), "k"))
        unhinted = plan_of(facts.join(checked_broadcast(big, max_rows=100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in unhinted


def _report_functions():
    from basketlens.plans import approx_reports, fraud_reports as fr, sales_reports as sr

    modules = (behaviour_reports, sr, fr, approx_reports)
    return [
        getattr(m, name)
        for m in modules
        for name in dir(m)
        if not name.startswith("_") and name.islower() and callable(getattr(m, name))
        and getattr(getattr(m, name), "__module__", "") == m.__name__
    ]


@pytest.mark.parametrize("query", _report_functions(), ids=lambda f: f.__name__)
def test_no_cross_joins(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


PYTHON_ALLOWED = {"normalize_brand_names"}  # Unicode NFKC per distinct spelling


@pytest.mark.parametrize(
    "query", [f for f in _report_functions() if f.__name__ not in PYTHON_ALLOWED], ids=lambda f: f.__name__
)
def test_reports_stay_in_the_jvm(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "query,tables",
    [
        (behaviour_reports.daily_purchase_rate, 1),
        (behaviour_reports.cart_abandonment_by_day, 1),
        (sales_reports.brand_sales_share, 1),
        (fraud_reports.transactions_by_age_range, 1),
        (fraud_reports.customer_fraud_risk_profile, 1),
        (approx_reports.approx_heavy_hitter_products, 1),
        (loading.data_quality_report, 4),
    ],
    ids=lambda v: getattr(v, "__name__", str(v)),
)
def test_reports_read_each_table_once(spark, query, tables):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == tables


def test_quality_counts_hold_no_whole_rows(spark):
    columns = [f"c{i}" for i in range(40)]
    rows = [(None, "1", *["x"] * 38), ("1", None, *["x"] * 38), ("1", None, *["x"] * 38), ("1", "1", *["x"] * 37, "2")]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    quality = upkeep.column_quality(table, "made_up", {"c39": "decimal"})
    plan = plan_of(quality)
    assert "HashAggregate" in plan and not re.search(r"HashAggregate\(keys=\[[^]]*\bc\d+#", plan)
    counts = {r.column_name: (r.rows, r.nulls, r.unparsable, r.repeated_rows) for r in quality.collect()}
    changed = {"c0": (4, 1, 0, 1), "c1": (4, 2, 0, 1), "c39": (4, 0, 3, 1)}
    assert counts == {c: (4, 0, 0, 1) for c in columns} | changed
