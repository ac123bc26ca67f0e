"""Merges, incremental loads and report jobs: repeatability and slicing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.operators import behaviour
from basketlens.plans import inputs, jobs, loading
from basketlens.plans.rfm_state import RfmTable
from basketlens.sources.files import ARRIVAL_COLUMNS, with_arrival_order
from basketlens.sources.sinks import PathSink, ReportExistsError
from basketlens.sources.workspace import checkpoint_root
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def _slices(df, n):
    """Cut a frame with arrival columns into n consecutive slices of stored order."""
    pos = df.withColumn("_pos", F.row_number().over(Window.orderBy(*ARRIVAL_COLUMNS)))
    total = pos.count()
    step = total // n + 1
    return [pos.where((F.col("_pos") > i * step) & (F.col("_pos") <= (i + 1) * step)).drop("_pos") for i in range(n)]


def _latest(raw):
    """Each transaction's last stored row, found with a window."""
    last = Window.partitionBy("Transaction_ID").orderBy(*[F.desc(c) for c in ARRIVAL_COLUMNS])
    return raw.withColumn("_nth", F.row_number().over(last)).where("_nth = 1").drop("_nth", *ARRIVAL_COLUMNS)


def test_upsert_in_slices_equals_one_load(spark, tmp_dir):
    raw = inputs.raw_table(spark, data_dir("odd"), "payments", arrival=True)
    table = loading.KeyedTable(spark, os.path.join(tmp_dir, "payments"), "Transaction_ID", ARRIVAL_COLUMNS)
    parts = _slices(raw, 3)
    # An old slice that comes again, later or twice, brings no old row back.
    for i in (0, 1, 0, 2, 1, 1):
        table.merge(i, parts[i])
    assert_same_rows(table.read().collect(), _latest(raw).collect())
    assert table.read().count() == raw.select("Transaction_ID").distinct().count()


def test_merge_writes_only_its_slice(spark, tmp_dir):
    raw = inputs.raw_table(spark, data_dir("sf0.001"), "payments", arrival=True)
    table = loading.KeyedTable(spark, os.path.join(tmp_dir, "payments"), "Transaction_ID", ARRIVAL_COLUMNS)
    table.merge("all", raw)
    table.merge("few", raw.limit(3))
    assert spark.read.parquet(os.path.join(tmp_dir, "payments", "slice=few")).count() <= 3


def test_stopped_merge_runs_again(spark, tmp_dir):
    events = inputs.shop_events(spark, data_dir("sf0.001"))
    table = RfmTable(spark, os.path.join(tmp_dir, "rfm"))
    # Left behind by a merge that stopped: files without the mark of a finished write.
    behaviour.rfm_totals(events).write.parquet(os.path.join(tmp_dir, "rfm", "slice=1"))
    os.rename(os.path.join(tmp_dir, "rfm", "slice=1", "_SUCCESS"), os.path.join(tmp_dir, "unfinished"))
    assert table.merge(1, events) and not table.merge(1, events)
    assert_same_rows(table.scores().collect(), behaviour.rfm_scores(events).collect())


def test_rfm_table_in_slices_equals_batch_and_skips_repeats(spark, tmp_dir):
    raw = with_arrival_order(inputs.read_table(spark, data_dir("odd"), "shop_events"))
    table = RfmTable(spark, os.path.join(tmp_dir, "rfm"))
    parts = _slices(raw, 4)
    for i, part in enumerate(parts):
        assert table.merge(f"s{i}", inputs.type_shop_events(part.drop(*ARRIVAL_COLUMNS)))
    assert not table.merge("s1", inputs.type_shop_events(parts[1].drop(*ARRIVAL_COLUMNS)))
    batch = behaviour.rfm_scores(inputs.shop_events(spark, data_dir("odd")))
    assert_same_rows(table.scores().collect(), batch.collect())


def test_incremental_load_resumes_and_reloads_one_day(spark, tmp_dir):
    raw = inputs.raw_table(spark, data_dir("sf0.001"), "shop_events")
    table = os.path.join(tmp_dir, "days")
    first = [dt.date(2019, 11, d) for d in range(10, 13)]
    assert loading.load_event_days(raw, table, first) == first
    # A rerun over a longer range loads only the days not yet loaded.
    more = [dt.date(2019, 11, d) for d in range(10, 15)]
    assert loading.load_event_days(raw, table, more) == [dt.date(2019, 11, 13), dt.date(2019, 11, 14)]
    assert loading.load_event_days(raw, table, [dt.date(2019, 11, 11)], reload=True) == [dt.date(2019, 11, 11)]
    got = spark.read.parquet(table).groupBy("event_date").count().collect()
    typed = inputs.shop_events(spark, data_dir("sf0.001"))
    expected = typed.where(F.col("event_date").isin(more)).groupBy("event_date").count().collect()
    assert_same_rows(got, expected)


def test_sales_job_refuses_existing_table(spark, tmp_dir):
    sink = PathSink(os.path.join(tmp_dir, "reports"))
    s = inputs.order_lines(spark, data_dir("sf0.001"))
    c = inputs.city_levels(spark, data_dir("sf0.001"))
    first = {r["report"]: r["rows"] for r in jobs.publish_sales_reports(s, c, sink).collect()}
    assert set(first) == set(jobs.SALES_REPORTS)
    with pytest.raises(ReportExistsError):
        jobs.publish_sales_reports(s, c, sink)


def test_shopper_job_rerun_gives_same_tables(spark, tmp_dir):
    sink = PathSink(os.path.join(tmp_dir, "reports"))
    events = inputs.shop_events(spark, data_dir("sf0.001"))
    first = sorted(map(tuple, jobs.publish_shopper_behaviour(events, sink).collect()))
    second = sorted(map(tuple, jobs.publish_shopper_behaviour(events, sink).collect()))
    assert first == second
    assert_same_rows(sink.read(spark, "rfm_segment_counts").collect(), behaviour.rfm_segment_counts(events).collect())


def test_fraud_job_counts_records_and_hashes_ids(spark, tmp_dir):
    sink = PathSink(os.path.join(tmp_dir, "reports"))
    raw = inputs.raw_table(spark, data_dir("sf0.001"), "payments")
    rows = {r["report"]: r["rows"] for r in jobs.publish_fraud_profile(raw, sink).collect()}
    assert rows["records"] == raw.count()
    assert set(rows) == set(jobs.FRAUD_REPORTS) | {"records"}


def test_publish_all_params_override_defaults(spark, tmp_dir):
    root = tmp_dir
    d = data_dir("sf0.001")
    rows = jobs.publish_all(
        inputs.raw_table(spark, d, "shop_events"),
        inputs.raw_table(spark, d, "order_lines"),
        inputs.raw_table(spark, d, "city_levels"),
        inputs.raw_table(spark, d, "payments"),
        PathSink(os.path.join(root, "reports")),
        os.path.join(root, "staging"),
        params={"top_brands_by_purchases": {"n": 3}},
    ).collect()
    counts = {r["report"]: r["rows"] for r in rows}
    assert len(counts) == 14 and counts["top_brands_by_purchases"] == 3


def test_publish_all_can_drop_first_sales_and_city_rows(spark, tmp_dir):
    from basketlens.sources import read_city_csv, read_sales_tsv

    # Sales lines and cities made up for the test.
    header = ("sale_ord_id\tsale_ord_tm\titem_sku_id\titem_name\tbrandname\tsale_qtty\t"
              "before_prefr_unit_price\tafter_prefr_unit_price\tuser_site_province_id\tuser_site_city_id\n")
    lines = [("A", "1", "10.00", "13"), ("A", "1", "10.00", "13"), ("A", "2", "40.00", "13"), ("B", "3", "0", "13"),
             ("B", "1", "5.50", "1"), ("", "2", "4.00", "1"), ("C", "2.5", "x", "7"), ("C", "1", "0", "99")]
    with open(f"{tmp_dir}/sales.tsv", "w", encoding="utf-8") as f:
        f.write(header + "".join(f"1\t\t1\titem\t{b}\t{q}\t{p}\t{p}\t{pr}\t\n" for b, q, p, pr in lines))
    with open(f"{tmp_dir}/city.csv", "w", encoding="gbk") as f:
        f.write("dim_city_id,dim_city_name,dim_province_id,dim_province_name,city_level\n"
                "7,a,7,河南,1\n13,b,13,山东,1\n13,b,13,山东,1\n1,c,1,北京,1\n")
    d = data_dir("sf0.001")
    sink = PathSink(f"{tmp_dir}/reports")
    jobs.publish_all(
        inputs.raw_table(spark, d, "shop_events"),
        with_arrival_order(read_sales_tsv(spark, f"{tmp_dir}/sales.tsv")),
        with_arrival_order(read_city_csv(spark, f"{tmp_dir}/city.csv")),
        inputs.raw_table(spark, d, "payments"),
        sink,
        f"{tmp_dir}/staging",
        drop_first_rows=True,
    ).collect()
    assert_same_rows(sink.read(spark, "brand_avg_price").collect(), [("A", 40.0), ("B", 5.5), (None, 4.0)])
    assert [tuple(r) for r in sink.read(spark, "province_top_brands").orderBy(F.desc("total_sales")).collect()] == [
        ("B", 6), ("A", 4)]
    assert_same_rows(sink.read(spark, "province_sales_ranking").collect(), [("山东", 10), ("北京", 3)])
    assert sink.read(spark, "brand_sales_share").count() == 4


def test_jobs_publish_to_the_named_sink_and_leave_no_staging(spark, tmp_dir):
    sink = PathSink(os.path.join(tmp_dir, "reports"))
    work = os.path.join(checkpoint_root(spark), "basketlens")
    os.makedirs(work, exist_ok=True)
    before = os.listdir(work)
    first = jobs.sales_reports_job(spark, data_dir("sf0.001"), sink).collect()
    with pytest.raises(ReportExistsError):
        jobs.sales_reports_job(spark, data_dir("sf0.001"), sink)
    again = {r["report"]: r["rows"] for r in jobs.publish_all_reports(spark, data_dir("sf0.001"), sink).collect()}
    assert all(again[r["report"]] == r["rows"] for r in first) and len(again) == 14
    assert os.listdir(work) == before


def test_refresh_keeps_the_definition_of_a_table(spark, tmp_dir):
    sink = PathSink(tmp_dir)
    sink.create(spark.sql("SELECT 1L AS n, 'a' AS name"), "report")
    sink.refresh(spark.sql("SELECT 'b' AS name, 2 AS n"), "report")
    table = sink.read(spark, "report")
    assert table.dtypes == [("n", "bigint"), ("name", "string")]
    assert [tuple(r) for r in table.collect()] == [(2, "b")]


def test_one_report_can_be_published_alone(spark, tmp_dir):
    sink = PathSink(os.path.join(tmp_dir, "reports"))
    rows = jobs.publish_report(spark, data_dir("sf0.001"), "top_brands_by_purchases", sink, n=2).collect()
    assert [tuple(r) for r in rows] == [("top_brands_by_purchases", 2)]
    assert os.listdir(os.path.join(tmp_dir, "reports")) == ["top_brands_by_purchases"]
