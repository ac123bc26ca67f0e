"""Properties that must hold whatever the data: sums, equivalences, settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.operators import behaviour
from basketlens.plans import behaviour_reports, fraud_reports, inputs, sales_reports
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def test_segment_counts_add_up_to_buyers(spark):
    events = inputs.shop_events(spark, data_dir("odd"))
    buyers = behaviour.rfm_scores(events).count()
    assert behaviour.rfm_segment_counts(events).agg(F.sum("users")).first()[0] == buyers


def test_rfm_equals_join_of_its_parts(spark):
    events = inputs.shop_events(spark, data_dir("odd"))
    parts = (
        behaviour.user_recency(events)
        .join(behaviour.user_frequency(events), "user_id")
        .join(behaviour.user_monetary(events), "user_id", "left")
    )
    scores = behaviour.rfm_scores(events).select("user_id", "recency", "frequency", "monetary")
    assert_same_rows(scores.collect(), parts.collect())


def test_results_survive_repartitioning(spark):
    events = inputs.shop_events(spark, data_dir("odd"))
    shuffled = events.repartition(13, "brand")
    for op in (behaviour.rfm_segment_counts, behaviour.top_brands_by_purchases, behaviour.event_funnel_counts):
        assert_same_rows(op(shuffled).collect(), op(events).collect())


@pytest.mark.parametrize(
    "query",
    [
        behaviour_reports.rfm_scores,
        behaviour_reports.daily_purchase_rate,
        sales_reports.brand_sales_share,
        sales_reports.province_sales_ranking,
        fraud_reports.transactions_by_age_range,
        fraud_reports.customer_payment_velocity,
    ],
)
def test_results_do_not_depend_on_ansi_mode_or_time_zone(spark, query):
    baseline = query(spark, data_dir("odd")).collect()
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = query(spark, data_dir("odd")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert_same_rows(other, baseline)
