"""Loading, typing, de-duplication and merge jobs for the four inputs.

Jobs that write take an explicit output folder; the ``(spark, data_dir)``
entry points write into a fresh folder under the session's checkpoint
folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import prepare, upkeep
from basketlens.plans import inputs
from basketlens.plans.sql_common import ORDER_LINES_TYPED_SQL as _OL
from basketlens.plans.sql_common import PAYMENTS_TYPED_SQL as _TX
from basketlens.plans.sql_common import SHOP_EVENTS_TYPED_SQL as _EV
from basketlens.sources.files import ARRIVAL_COLUMNS
from basketlens.sources.workspace import work_path

SHOP_EVENT_QUALITY = {"event_time": "event_time", "price": "decimal"}
ORDER_LINE_QUALITY = {
    "sale_ord_tm": "time",
    "sale_qtty": "decimal",
    "before_prefr_unit_price": "decimal",
    "after_prefr_unit_price": "decimal",
}
CITY_LEVEL_QUALITY = {"city_level": "decimal"}
PAYMENT_QUALITY = {
    "Transaction_Date": "time",
    "Transaction_Amount": "decimal",
    "Quantity": "decimal",
    "Customer_Age": "decimal",
    "Is_Fraudulent": "decimal",
    "Account_Age_Days": "decimal",
    "Transaction_Hour": "decimal",
}


# --- clickstream ------------------------------------------------------------


def write_shop_events(raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Typed good rows partitioned by event date; unreadable rows kept as text."""
    good, bad = upkeep.split_shop_events(raw)
    good.write.mode("overwrite").partitionBy("event_date").parquet(table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def load_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clickstream (readable time and a user), unreadable rows set aside."""
    root = work_path(spark, "load_shop_events")
    write_shop_events(inputs.raw_table(spark, data_dir, "shop_events"), f"{root}/events", f"{root}/quarantine")
    typed = spark.read.parquet(f"{root}/events")
    return typed.select(
        "event_time", "event_date", "event_type", "product_id", "category_id",
        "category_code", "brand", "price", "user_id", "user_session",
    )


LOAD_SHOP_EVENTS_SQL = f"""
SELECT event_time, event_date, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM ({_EV}) ev WHERE event_time IS NOT NULL AND user_id IS NOT NULL
"""


def dedupe_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct clickstream row, values unchanged."""
    return inputs.raw_table(spark, data_dir, "shop_events").distinct()


DEDUPE_SHOP_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"


def load_event_days(
    raw: DataFrame,
    table_path: str,
    days: Iterable[dt.date],
    batch_days: int = 7,
    reload: bool = False,
) -> list[dt.date]:
    """Load event days into a day-partitioned table; resumable and repeatable.

    Days are written in batches, one scan per batch, with dynamic partition
    overwrite: loading a day replaces exactly that day's partition.  A day's
    marker is written after its batch commits, so a stopped run is completed
    by running it again (marked days are skipped unless ``reload``).
    Returns the days loaded by this call.
    """
    spark = raw.sparkSession
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()

    def marker(day: dt.date):
        return jvm.org.apache.hadoop.fs.Path(f"{table_path}/_loaded/{day.isoformat()}")

    def is_marked(day: dt.date) -> bool:
        path = marker(day)
        return path.getFileSystem(hconf).exists(path)

    todo = sorted({d for d in days if reload or not is_marked(d)})
    for i in range(0, len(todo), batch_days):
        batch = todo[i : i + batch_days]
        # A text range on the raw times lets the scan skip other days' data.
        in_range = (F.col("event_time") >= batch[0].isoformat()) & (
            F.col("event_time") < (batch[-1] + dt.timedelta(days=1)).isoformat()
        )
        typed = prepare.type_shop_events(raw.where(in_range)).where(F.col("event_date").isin(batch))
        if reload:
            # Dynamic overwrite leaves partitions without new rows; empty those of days that have none now.
            filled = {row["event_date"] for row in typed.select("event_date").distinct().collect()}
            for day in sorted(set(batch) - filled):
                partition = f"{table_path}/event_date={day.isoformat()}"
                path = jvm.org.apache.hadoop.fs.Path(partition)
                if path.getFileSystem(hconf).exists(path):
                    typed.where(F.lit(False)).drop("event_date").write.mode("overwrite").parquet(partition)
        (
            typed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(table_path)
        )
        for day in batch:
            path = marker(day)
            path.getFileSystem(hconf).create(path, True).close()
    return todo


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def incremental_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream loaded day by day for 2019-10-01..2019-11-30; rows and users per day."""
    table = work_path(spark, "incremental_event_load")
    raw = inputs.raw_table(spark, data_dir, "shop_events")
    load_event_days(raw, table, day_range(dt.date(2019, 10, 1), dt.date(2019, 11, 30)))
    return spark.read.parquet(table).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


INCREMENTAL_EVENT_LOAD_SQL = f"""
SELECT event_date, count(*) AS rows, count(DISTINCT user_id) AS distinct_users
FROM ({_EV}) ev WHERE event_date BETWEEN date '2019-10-01' AND date '2019-11-30'
GROUP BY event_date
"""


# --- sales and cities -------------------------------------------------------


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales lines written as a table, one row per input row."""
    path = work_path(spark, "load_order_lines")
    inputs.order_lines(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


LOAD_ORDER_LINES_SQL = _OL


def load_city_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province dimension, one row per distinct city row, tier as int."""
    path = work_path(spark, "load_city_levels")
    raw = inputs.raw_table(spark, data_dir, "city_levels")
    prepare.type_city_levels(raw.distinct()).write.parquet(path)
    return spark.read.parquet(path)


LOAD_CITY_LEVELS_SQL = r"""
SELECT DISTINCT dim_city_id, dim_city_name, dim_province_id, dim_province_name,
  CASE WHEN regexp_full_match(city_level, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(city_level) AS INTEGER) END AS city_level
FROM city_levels
"""


# --- payments ---------------------------------------------------------------


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments with lower-case names, every record kept."""
    path = work_path(spark, "load_payments")
    inputs.payments(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


LOAD_PAYMENTS_SQL = _TX


def complete_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments whose 16 fields are all present and parseable."""
    return prepare.drop_incomplete_rows(inputs.payments(spark, data_dir))


COMPLETE_PAYMENTS_SQL = f"SELECT * FROM ({_TX}) t WHERE COLUMNS(*) IS NOT NULL"


def pseudonymize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with both ids replaced by 8 hex digits of their MD5."""
    raw = inputs.raw_table(spark, data_dir, "payments")
    return prepare.pseudonymize(
        raw, rename={"Transaction_ID": "transaction_id", "Customer_ID": "customer_id"}
    )


PSEUDONYMIZE_PAYMENTS_SQL = """
SELECT substr(md5(Transaction_ID), 1, 8) AS transaction_id, substr(md5(Customer_ID), 1, 8) AS customer_id,
       * EXCLUDE (Transaction_ID, Customer_ID)
FROM payments
"""


def payment_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of payment records, as a one-row table."""
    return prepare.row_count(inputs.raw_table(spark, data_dir, "payments"))


PAYMENT_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM payments"


def payment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered as several distinct rows, and the columns that differ."""
    return upkeep.changed_columns(inputs.raw_table(spark, data_dir, "payments"), "Transaction_ID").withColumnRenamed(
        "Transaction_ID", "transaction_id"
    )


PAYMENT_CORRECTIONS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM payments), g AS (SELECT Transaction_ID AS transaction_id, "
    "count(*) AS versions, list_sort(list_filter(["
    + ", ".join(
        f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
        for c in prepare.PAYMENT_COLUMNS
        if c != "Transaction_ID"
    )
    + "], lambda x: x IS NOT NULL)) AS changed_columns FROM d GROUP BY Transaction_ID) "
    "SELECT * FROM g WHERE versions >= 2"
)


class KeyedTable:
    """A table of one current row per key, kept by merging slices of deliveries.

    Every slice is a partition with its newest row per key and the place of
    that row in the deliveries.  Reading takes the latest delivery of each key,
    so slices may come in any order, and merging one again replaces its
    partition and changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order_by: Sequence[str]):
        self.spark, self.path, self.key, self.order_by = spark, path, key, order_by

    def merge(self, slice_name: str | int, rows: DataFrame) -> None:
        """Update the keys of ``rows`` and add new ones."""
        placed = rows.withColumns({c: F.struct(*self.order_by) for c in ("delivered", "_order")}).drop(*self.order_by)
        upkeep.latest_per_key(placed, self.key, ["_order"]).write.mode("overwrite").parquet(f"{self.path}/slice={slice_name}")

    def read(self) -> DataFrame:
        return upkeep.latest_per_key(self.spark.read.parquet(self.path).drop("slice"), self.key, ["delivered"])


def in_slices(raw: DataFrame, slices: int = 3) -> list[DataFrame]:
    """Rows with arrival columns in so many slices, about in stored order."""
    rows = (raw.agg(F.max("_arrival_row")).first()[0] or 0) + 1
    return [raw.where(F.floor(F.col("_arrival_row") * slices / rows) == i) for i in range(slices)]


def upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per transaction id, from slices merged one after the other: the last delivery wins."""
    table = KeyedTable(spark, work_path(spark, "upsert_payments"), "Transaction_ID", ARRIVAL_COLUMNS)
    for i, rows in enumerate(in_slices(inputs.raw_table(spark, data_dir, "payments", arrival=True))):
        table.merge(i, rows)
    return table.read()


# --- data quality -----------------------------------------------------------


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, unparsable values and repeated rows per input column."""
    parts = [
        upkeep.column_quality(inputs.raw_table(spark, data_dir, "shop_events"), "shop_events", SHOP_EVENT_QUALITY),
        upkeep.column_quality(inputs.raw_table(spark, data_dir, "order_lines"), "order_lines", ORDER_LINE_QUALITY),
        upkeep.column_quality(inputs.raw_table(spark, data_dir, "city_levels"), "city_levels", CITY_LEVEL_QUALITY),
        upkeep.column_quality(inputs.raw_table(spark, data_dir, "payments"), "payments", PAYMENT_QUALITY),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality_sql(table: str, columns: tuple[str, ...], kinds: dict[str, str]) -> str:
    decimal = r"regexp_full_match({c}, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')"
    ts = r"regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
    parts = []
    for c in columns:
        kind = kinds.get(c, "text")
        if kind == "event_time":
            ok = ts.format(c=f"substr({c}, 1, 19)")
        elif kind == "time":
            ok = ts.format(c=f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')")
        elif kind == "decimal":
            ok = decimal.format(c=c)
        else:
            ok = None
        unparsable = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce({ok}, false))" if ok else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST({unparsable} AS BIGINT) AS unparsable, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _quality_sql("shop_events", prepare.SHOP_EVENT_COLUMNS, SHOP_EVENT_QUALITY),
        _quality_sql(
            "order_lines",
            ("sale_ord_id", "sale_ord_tm", "item_sku_id", "item_name", "brandname", "sale_qtty",
             "before_prefr_unit_price", "after_prefr_unit_price", "user_site_province_id", "user_site_city_id"),
            ORDER_LINE_QUALITY,
        ),
        _quality_sql(
            "city_levels",
            ("dim_city_id", "dim_city_name", "dim_province_id", "dim_province_name", "city_level"),
            CITY_LEVEL_QUALITY,
        ),
        _quality_sql("payments", prepare.PAYMENT_COLUMNS, PAYMENT_QUALITY),
    ]
)
