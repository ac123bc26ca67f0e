"""Scans of the four inputs.

The delimited readers keep every column as text: the files carry a header
line but no types, and the jobs cast what they need by column name, so a
file with extra columns or another column order still loads.  An empty field
is NULL, a quoted empty field is empty text.  Parquet copies
of the same tables load with ``read_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

ARRIVAL_COLUMNS = ("_arrival_file", "_arrival_block", "_arrival_row")

#: What an empty field stands for while it is parsed.  Spark turns it into NULL;
#: being no empty text, it keeps quoted empty fields apart as ''.
EMPTY_FIELD = "\0"


def _text_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("header", True).option("inferSchema", False).option("nullValue", EMPTY_FIELD)


def read_clickstream_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated clickstream with a header line, all columns as text."""
    return _text_reader(spark).csv(path)


def read_sales_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated sales lines with a header line, all columns as text."""
    return (
        _text_reader(spark)
        .option("sep", "\t")
        .csv(path)
    )


def read_city_csv(spark: SparkSession, path: str, encoding: str = "GBK") -> DataFrame:
    """Comma-separated city dimension in a legacy encoding (GBK by default).

    Spark 4 only decodes charsets outside its built-in list when
    ``spark.sql.legacy.javaCharsets`` is on, and the flag is read again when
    the scan runs, so it is switched on for the session and left on.
    """
    if encoding.replace("-", "").upper() not in ("UTF8", "USASCII", "ISO88591", "UTF16"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return (
        _text_reader(spark)
        .option("encoding", encoding)
        .csv(path)
    )


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """UTF-8 payments CSV whose quoted fields hold newlines, commas and "".

    Any Hadoop path works (local, HDFS, object stores).  A multi-line file
    cannot be split, so one task reads each file: deliver many files for
    parallel reads.
    """
    return (
        _text_reader(spark)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet copy of a table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Add the position of each row in the stored files, i.e. arrival order.

    Must be applied directly to a file scan.  The position is (file path,
    start of the file split, increasing id within the task); ordering by the
    three columns gives the stored order across files and splits without
    moving any data, and it is recomputed identically if a task is retried.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_arrival_file"),
        F.col("_metadata.file_block_start").alias("_arrival_block"),
        F.monotonically_increasing_id().alias("_arrival_row"),
    )


def drop_arrival_order(df: DataFrame) -> DataFrame:
    """Remove the columns added by ``with_arrival_order``."""
    return df.drop(*ARRIVAL_COLUMNS)
