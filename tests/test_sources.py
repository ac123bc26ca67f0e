"""Readers of the delimited inputs and the report sinks."""

from __future__ import annotations

import os

import pytest

from basketlens.operators import prepare, sales
from basketlens.sources import (
    CatalogSink,
    PathSink,
    read_city_csv,
    read_clickstream_csv,
    read_payments_csv,
    read_sales_tsv,
)
from basketlens.sources.sinks import ReportExistsError


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_clickstream_csv_all_text_and_extra_columns(spark, tmp_dir):
    # A made-up event row.
    path = _write(
        os.path.join(tmp_dir, "events.csv"),
        "user_id,event_time,extra,event_type,price\n7,2019-11-12 09:00:00 UTC,z,purchase, 3.50\n",
    )
    df = read_clickstream_csv(spark, path)
    assert all(t == "string" for _, t in df.dtypes)
    assert df.columns == ["user_id", "event_time", "extra", "event_type", "price"]
    assert df.collect()[0]["price"] == " 3.50"


def test_sales_tsv_and_gbk_city_round_trip(spark, tmp_dir):
    # Made-up sales lines and cities.
    s_path = _write(
        os.path.join(tmp_dir, "sales.tsv"),
        "brandname\tsale_qtty\tafter_prefr_unit_price\tuser_site_province_id\n"
        "智佳（JOGRA）\t2\t10.00\t13\nA\t1\t5\t13\n",
    )
    c_path = _write(
        os.path.join(tmp_dir, "city.csv"),
        "dim_city_id,dim_city_name,dim_province_id,dim_province_name,city_level\n"
        "1301,济南市,13,山东,2\n1302,青岛市,13,山东,2\n1101,北京市,11,北京,1\n",
        encoding="gbk",
    )
    raw_sales = read_sales_tsv(spark, s_path)
    raw_city = read_city_csv(spark, c_path)
    names = sorted(r["dim_province_name"] for r in raw_city.collect())
    assert names == ["北京", "山东", "山东"]
    out = os.path.join(tmp_dir, "city_utf8")
    prepare.type_city_levels(raw_city).write.parquet(out)
    assert sorted(r["dim_city_name"] for r in spark.read.parquet(out).collect()) == ["北京市", "济南市", "青岛市"]
    lines = raw_sales.selectExpr(
        "1 AS sale_ord_id", "NULL AS sale_ord_tm", "1 AS item_sku_id", "NULL AS item_name", "brandname",
        "sale_qtty", "after_prefr_unit_price AS before_prefr_unit_price", "after_prefr_unit_price",
        "user_site_province_id", "NULL AS user_site_city_id",
    )
    top = sales.province_top_brands(prepare.type_order_lines(lines), prepare.type_city_levels(raw_city))
    assert [tuple(r) for r in top.collect()] == [("智佳（JOGRA）", 4), ("A", 2)]


def test_multiline_payments(spark, tmp_dir):
    # made-up addresses for the test
    path = _write(
        os.path.join(tmp_dir, "tx.csv"),
        'id,addr,n\n1,"a\nb ""q"", c",3\n2,,\n3,"",x\n',
    )
    rows = read_payments_csv(spark, path).orderBy("id").collect()
    assert len(rows) == 3
    assert rows[0]["addr"] == 'a\nb "q", c'
    assert rows[1]["addr"] is None and rows[2]["addr"] == ""


def test_path_sink_create_refuses_existing_and_refresh_replaces(spark, tmp_dir):
    sink = PathSink(os.path.join(tmp_dir, "reports"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sink.create(first, "r")
    with pytest.raises(ReportExistsError):
        sink.create(first, "r")
    sink.refresh(first.limit(1), "r")
    sink.refresh(first.limit(1), "r")
    assert sink.read(spark, "r").count() == 1
    assert sink.exists(spark, "r") and not sink.exists(spark, "missing")


def test_catalog_sink_refresh_keeps_definition(spark):
    sink = CatalogSink("default")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    name = "sink_case_table"
    spark.sql(f"DROP TABLE IF EXISTS default.{name}")
    sink.refresh(df, name)
    sink.refresh(df.union(df), name)
    assert sink.read(spark, name).count() == 2
    with pytest.raises(ReportExistsError):
        sink.create(df, name)
    spark.sql(f"DROP TABLE IF EXISTS default.{name}")


def test_quoted_empty_fields_are_text_and_empty_fields_null(spark, tmp_dir):
    with open(f"{tmp_dir}/events.csv", "w", encoding="utf-8") as f:
        f.write('event_type,brand\n"",a\n,b\n')
    rows = read_clickstream_csv(spark, f"{tmp_dir}/events.csv").collect()
    assert sorted(((r["event_type"], r["brand"]) for r in rows), key=repr) == [("", "a"), (None, "b")]
