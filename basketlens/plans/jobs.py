"""Report jobs: compute a family of reports and publish each to a sink.

* ``publish_shopper_behaviour`` — five clickstream reports, refreshed, so a
  rerun leaves the same tables.
* ``publish_sales_reports`` — four sales reports, each table created; an
  existing table stops the job with an error naming it.
* ``publish_fraud_profile`` — counts the payment records, hashes the ids and
  creates five fraud report tables, stopping at an existing one.
* ``publish_all`` — the launcher: reads the four inputs once, stages their
  typed form as Parquet, and refreshes all fourteen reports.
* ``publish_from_files`` — the launcher over the original delimited files.
* ``publish_report`` — one report alone.

The sink says where the tables go, e.g. ``PathSink("/data/reports")``.  The
functions over a folder of tables take one too; without it they publish to a
new work folder.

Each job returns a small DataFrame ``report, rows`` with the rows written to
every table, counted from the written table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import behaviour, fraud, prepare, sales
from basketlens.plans import inputs
from basketlens.sources.files import (
    ARRIVAL_COLUMNS,
    read_city_csv,
    read_clickstream_csv,
    read_payments_csv,
    read_sales_tsv,
)
from basketlens.sources.sinks import PathSink, ReportSink
from basketlens.sources.workspace import work_folder, work_path

Params = Mapping[str, Mapping[str, object]]

SHOPPER_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "top_brands_by_purchases": behaviour.top_brands_by_purchases,
    "rfm_segment_counts": behaviour.rfm_segment_counts,
    "hourly_purchase_revenue": behaviour.hourly_purchase_revenue,
    "daily_purchase_rate": behaviour.daily_purchase_rate,
    "event_funnel_counts": behaviour.event_funnel_counts,
}
SALES_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "brand_avg_price": lambda s, c, **kw: sales.brand_avg_price(s, **kw),
    "brand_sales_share": lambda s, c, **kw: sales.brand_sales_share(s, **kw),
    "province_top_brands": sales.province_top_brands,
    "province_sales_ranking": sales.province_sales_ranking,
}
FRAUD_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "transactions_by_age_range": fraud.transactions_by_age_range,
    "fraud_rate_by_account_age": fraud.fraud_rate_by_account_age,
    "top_fraud_amounts_by_category": fraud.top_fraud_amounts_by_category,
    "fraud_by_time_slot": fraud.fraud_by_time_slot,
    "preferred_payment_by_amount": fraud.preferred_payment_by_amount,
}

#: Columns that the reports read; jobs stage only these.
EVENT_COLUMNS = ("event_time", "event_date", "event_type", "brand", "price", "user_id")
SALES_COLUMNS = ("brandname", "sale_qtty", "units_int", "after_prefr_unit_price", "user_site_province_id")
CITY_COLUMNS = ("dim_province_id", "dim_province_name")
PAYMENT_COLUMNS = (
    "transaction_amount", "payment_method", "product_category", "customer_age",
    "is_fraudulent", "account_age_days", "transaction_hour",
)


def write_counted(sink: ReportSink, df: DataFrame, name: str, mode: str) -> int:
    """Write a report and return the rows now in its table.

    The count reads the written table (for Parquet, from file footers), in
    the same thread as the write, so concurrent reports overlap it too.
    """
    sink.write(df, name, mode)
    return sink.read(df.sparkSession, name).count()


def report_rows(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The ``report, rows`` table of a job."""
    return spark.createDataFrame(list(counts.items()), "report string, rows bigint")


def _run_all(tasks: list[Callable[[], None]], parallel: int) -> None:
    """Run independent Spark jobs from several driver threads at once.

    Small reports leave most executors idle; submitting them together lets
    the scheduler interleave their tasks.  The first failure is raised.
    """
    if parallel <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def publish_shopper_behaviour(
    events: DataFrame,
    sink: ReportSink,
    params: Params | None = None,
    mode: str = "refresh",
    parallel: int = 4,
) -> DataFrame:
    """Five clickstream reports from typed events, written with ``mode``.

    Refreshing reports are independent, so they are written concurrently;
    in ``create`` mode they are written in order and the first existing
    table stops the job.
    """
    params = params or {}
    counts: dict[str, int] = {}

    def publish(name: str, op: Callable[..., DataFrame]) -> None:
        counts[name] = write_counted(sink, op(events, **params.get(name, {})), name, mode)

    tasks = [(lambda name=name, op=op: publish(name, op)) for name, op in SHOPPER_REPORTS.items()]
    _run_all(tasks, parallel if mode == "refresh" else 1)
    return report_rows(events.sparkSession, {name: counts[name] for name in SHOPPER_REPORTS})


def publish_sales_reports(
    sales_lines: DataFrame, city: DataFrame, sink: ReportSink, params: Params | None = None, mode: str = "create"
) -> DataFrame:
    """Four sales reports from typed sales lines and cities."""
    params = params or {}
    counts = {
        name: write_counted(sink, op(sales_lines, city, **params.get(name, {})), name, mode)
        for name, op in SALES_REPORTS.items()
    }
    return report_rows(sales_lines.sparkSession, counts)


def publish_fraud_profile(
    payments_raw: DataFrame,
    sink: ReportSink,
    params: Params | None = None,
    mode: str = "create",
    staging: str | None = None,
) -> DataFrame:
    """Count records, hash ids, and publish the five fraud reports.

    The ids are hashed before any report sees them.  With ``staging`` the
    typed, hashed payments are written there once (the multi-line input is
    parsed a single time) and every report reads the staged copy.
    """
    params = params or {}
    tx = prepare.type_payments(prepare.pseudonymize(payments_raw)).select(*PAYMENT_COLUMNS)
    if staging:
        tx = stage(tx, staging)
    counts = {
        name: write_counted(sink, op(tx, **params.get(name, {})), name, mode) for name, op in FRAUD_REPORTS.items()
    }
    return report_rows(payments_raw.sparkSession, {**counts, "records": tx.count()})


def stage_inputs(
    events_raw: DataFrame,
    sales_raw: DataFrame,
    city_raw: DataFrame,
    payments_raw: DataFrame,
    staging: str,
    parallel: int = 4,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Type each input once and write the columns of the reports; return the staged tables.

    Customer and transaction ids are not among them.

    Every report then reads columnar, typed data instead of re-parsing the
    text inputs; clickstream days are partitions, so day-bounded reports
    read only their days.  The staged copy also cuts the lineage: a lost
    executor recomputes from the staged files, not from the text inputs.
    """
    spark = events_raw.sparkSession
    writes = [
        lambda: stage(
            prepare.type_shop_events(events_raw).select(*EVENT_COLUMNS), f"{staging}/shop_events", "event_date"
        ),
        lambda: stage(prepare.type_order_lines(sales_raw).select(*SALES_COLUMNS), f"{staging}/order_lines"),
        lambda: stage(prepare.type_city_levels(city_raw).select(*CITY_COLUMNS), f"{staging}/city_levels"),
        lambda: stage(prepare.type_payments(payments_raw).select(*PAYMENT_COLUMNS), f"{staging}/payments"),
    ]
    _run_all(writes, parallel)
    return (
        spark.read.parquet(f"{staging}/shop_events"),
        spark.read.parquet(f"{staging}/order_lines"),
        spark.read.parquet(f"{staging}/city_levels"),
        spark.read.parquet(f"{staging}/payments"),
    )


def publish_all(
    events_raw: DataFrame,
    sales_raw: DataFrame,
    city_raw: DataFrame,
    payments_raw: DataFrame,
    sink: ReportSink,
    staging: str,
    params: Params | None = None,
    parallel: int = 4,
    drop_first_rows: bool = False,
    mode: str = "refresh",
) -> DataFrame:
    """All fourteen reports, each table refreshed; a rerun gives the same tables.

    In ``create`` mode they are written in order and the first existing table
    stops the job.

    The typed inputs are staged once, then the reports are written
    concurrently from ``parallel`` driver threads.

    ``drop_first_rows`` applies the old header clean-up of the sales jobs:
    the first stored row of the sales and city inputs, and every row equal
    to it, is left out of the average price, province top brands and
    province ranking (not of the sales share).  The raw sales and city
    frames must then carry arrival order (``with_arrival_order`` on their
    scans).
    """
    params = params or {}
    events, sales_lines, city, tx = stage_inputs(events_raw, sales_raw, city_raw, payments_raw, staging, parallel)
    sales_kept, city_kept = sales_lines, city
    if drop_first_rows:
        order = list(ARRIVAL_COLUMNS)
        sales_kept = stage(
            prepare.type_order_lines(prepare.drop_first_row_copies(sales_raw, order).drop(*order)),
            f"{staging}/order_lines_kept",
        )
        city_kept = stage(
            prepare.type_city_levels(prepare.drop_first_row_copies(city_raw, order)),
            f"{staging}/city_levels_kept",
        )
    reports: dict[str, DataFrame] = {}
    for name, op in SHOPPER_REPORTS.items():
        reports[name] = op(events, **params.get(name, {}))
    for name, op in SALES_REPORTS.items():
        if name == "brand_sales_share":
            reports[name] = op(sales_lines, city, **params.get(name, {}))
        else:
            reports[name] = op(sales_kept, city_kept, **params.get(name, {}))
    for name, op in FRAUD_REPORTS.items():
        reports[name] = op(tx, **params.get(name, {}))
    counts: dict[str, int] = {}

    def publish(name: str, df: DataFrame) -> None:
        counts[name] = write_counted(sink, df, name, mode)

    tasks = [(lambda n=n, df=df: publish(n, df)) for n, df in reports.items()]
    _run_all(tasks, parallel if mode == "refresh" else 1)
    return report_rows(events_raw.sparkSession, {name: counts[name] for name in reports})


def publish_from_files(
    spark: SparkSession,
    clickstream_csv: str,
    sales_tsv: str,
    city_csv: str,
    payments_csv: str,
    sink: ReportSink,
    params: Params | None = None,
    mode: str = "refresh",
) -> DataFrame:
    """All fourteen reports from the original delimited files.

    Returns ``kind, name, rows``: the records read from each file and the rows
    now in each report's table.
    """
    raw = {
        "shop_events": read_clickstream_csv(spark, clickstream_csv),
        "order_lines": read_sales_tsv(spark, sales_tsv),
        "city_levels": read_city_csv(spark, city_csv),
        "payments": read_payments_csv(spark, payments_csv),
    }
    with work_folder(spark, "report-inputs") as staging:
        reports = publish_all(*raw.values(), sink, staging, params, mode=mode).collect()
        rows = [("file", name, spark.read.parquet(f"{staging}/{name}").count()) for name in raw]
    rows += [("report", row["report"], row["rows"]) for row in reports]
    return spark.createDataFrame(rows, "kind string, name string, rows bigint")


# --- entry points over a folder of tables -------------------------------------


def publish_report(
    spark: SparkSession, data_dir: str, name: str, sink: ReportSink, mode: str = "refresh", **params: object
) -> DataFrame:
    """Publish the report ``name`` alone."""
    if name in SHOPPER_REPORTS:
        report = SHOPPER_REPORTS[name](inputs.shop_events(spark, data_dir), **params)
    elif name in SALES_REPORTS:
        report = SALES_REPORTS[name](inputs.order_lines(spark, data_dir), inputs.city_levels(spark, data_dir), **params)
    elif name in FRAUD_REPORTS:
        report = FRAUD_REPORTS[name](inputs.payments(spark, data_dir), **params)
    else:
        raise ValueError(f"unknown report {name!r}")
    return report_rows(spark, {name: write_counted(sink, report, name, mode)})


def stage(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    Jobs that run several reports over one input read it, parse it and
    write it here once; every report then scans the typed columnar copy.
    The copy also cuts the lineage, so a lost executor is recomputed from
    the staged files rather than from the raw input.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _own_sink(spark: SparkSession, job: str) -> ReportSink:
    """A new folder of reports, for runs that name no destination."""
    return PathSink(work_path(spark, f"{job}-reports"))


def shopper_behaviour_job(spark: SparkSession, data_dir: str, sink: ReportSink | None = None) -> DataFrame:
    """Run the five clickstream reports with default parameters."""
    with work_folder(spark, "shopper_behaviour_job") as staging:
        events = stage(inputs.shop_events(spark, data_dir).select(*EVENT_COLUMNS), staging, "event_date")
        return publish_shopper_behaviour(events, sink or _own_sink(spark, "shopper_behaviour_job"))


def sales_reports_job(spark: SparkSession, data_dir: str, sink: ReportSink | None = None) -> DataFrame:
    """Run the four sales reports with default parameters, creating each table."""
    with work_folder(spark, "sales_reports_job") as staging:
        lines = stage(inputs.order_lines(spark, data_dir).select(*SALES_COLUMNS), f"{staging}/order_lines")
        city = stage(inputs.city_levels(spark, data_dir).select(*CITY_COLUMNS), f"{staging}/city_levels")
        return publish_sales_reports(lines, city, sink or _own_sink(spark, "sales_reports_job"))


def fraud_profile_job(spark: SparkSession, data_dir: str, sink: ReportSink | None = None) -> DataFrame:
    """Run the fraud job: count, hash ids, create the five fraud report tables."""
    with work_folder(spark, "fraud_profile_job") as staging:
        raw = inputs.raw_table(spark, data_dir, "payments")
        return publish_fraud_profile(raw, sink or _own_sink(spark, "fraud_profile_job"), staging=staging)


def publish_all_reports(spark: SparkSession, data_dir: str, sink: ReportSink | None = None) -> DataFrame:
    """Launcher: load the four inputs once and refresh all fourteen reports."""
    raw = [inputs.raw_table(spark, data_dir, t) for t in ("shop_events", "order_lines", "city_levels", "payments")]
    with work_folder(spark, "publish_all_reports") as staging:
        return publish_all(*raw, sink or _own_sink(spark, "publish_all_reports"), staging)


# DuckDB statements of the jobs' results: the row count of every report.


def _counts_sql(statements: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql}) r" for name, sql in statements.items()
    )


def _report_statements() -> dict[str, dict[str, str]]:
    from basketlens.plans import behaviour_reports as b
    from basketlens.plans import fraud_reports as f
    from basketlens.plans import sales_reports as s

    return {
        "shopper": {
            "top_brands_by_purchases": b.TOP_BRANDS_BY_PURCHASES_SQL,
            "rfm_segment_counts": b.RFM_SEGMENT_COUNTS_SQL,
            "hourly_purchase_revenue": b.HOURLY_PURCHASE_REVENUE_SQL,
            "daily_purchase_rate": b.DAILY_PURCHASE_RATE_SQL,
            "event_funnel_counts": b.EVENT_FUNNEL_COUNTS_SQL,
        },
        "sales": {
            "brand_avg_price": s.BRAND_AVG_PRICE_SQL,
            "brand_sales_share": s.BRAND_SALES_SHARE_SQL,
            "province_top_brands": s.PROVINCE_TOP_BRANDS_SQL,
            "province_sales_ranking": s.PROVINCE_SALES_RANKING_SQL,
        },
        "fraud": {
            "transactions_by_age_range": f.TRANSACTIONS_BY_AGE_RANGE_SQL,
            "fraud_rate_by_account_age": f.FRAUD_RATE_BY_ACCOUNT_AGE_SQL,
            "top_fraud_amounts_by_category": f.TOP_FRAUD_AMOUNTS_BY_CATEGORY_SQL,
            "fraud_by_time_slot": f.FRAUD_BY_TIME_SLOT_SQL,
            "preferred_payment_by_amount": f.PREFERRED_PAYMENT_BY_AMOUNT_SQL,
        },
    }


_STATEMENTS = _report_statements()
SHOPPER_BEHAVIOUR_JOB_SQL = _counts_sql(_STATEMENTS["shopper"])
SALES_REPORTS_JOB_SQL = _counts_sql(_STATEMENTS["sales"])
FRAUD_PROFILE_JOB_SQL = (
    _counts_sql(_STATEMENTS["fraud"]) + "\nUNION ALL\nSELECT 'records' AS report, count(*) AS rows FROM payments"
)
PUBLISH_ALL_REPORTS_SQL = _counts_sql({**_STATEMENTS["shopper"], **_STATEMENTS["sales"], **_STATEMENTS["fraud"]})
