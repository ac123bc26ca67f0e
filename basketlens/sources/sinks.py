"""Report sinks: where each report table is published.

Two write modes exist, as in the shop's jobs:

* ``create`` makes a new table and fails if the table already exists;
* ``refresh`` replaces every row of the table but keeps its definition
  (column types, grants, indexes), creating the table if it is missing.

A rerun of a job that refreshes leaves each table equal to one run's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


#: Error conditions that mean a report's table or folder is there already.
ALREADY_EXISTS = ("PATH_ALREADY_EXISTS", "TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_ALREADY_EXISTS")


class ReportExistsError(RuntimeError):
    """Raised by ``create`` when the report table is already there."""


class ReportSink:
    """Interface of a report destination."""

    def create(self, df: DataFrame, name: str) -> None:
        raise NotImplementedError

    def refresh(self, df: DataFrame, name: str) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        raise NotImplementedError

    def exists(self, spark: SparkSession, name: str) -> bool:
        raise NotImplementedError

    def write(self, df: DataFrame, name: str, mode: str) -> None:
        if mode == "create":
            self.create(df, name)
        elif mode == "refresh":
            self.refresh(df, name)
        else:
            raise ValueError(f"unknown write mode {mode!r}")


class JdbcSink(ReportSink):
    """Tables in a relational database reached over JDBC.

    ``create`` uses save mode ``errorifexists``; ``refresh`` uses
    ``overwrite`` with ``truncate`` so the existing table definition stays.
    The JDBC driver jar must be on the Spark class path.
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None):
        self.url = url
        self.properties = dict(properties or {})

    def create(self, df: DataFrame, name: str) -> None:
        try:
            df.write.jdbc(self.url, name, mode="errorifexists", properties=self.properties)
        except AnalysisException as err:
            if err.getCondition() not in ALREADY_EXISTS:
                raise
            raise ReportExistsError(f"report table {name} already exists") from err

    def refresh(self, df: DataFrame, name: str) -> None:
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .jdbc(self.url, name, properties=self.properties)
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(self.url, name, properties=self.properties)

    def exists(self, spark: SparkSession, name: str) -> bool:
        try:
            self.read(spark, name).schema
        except Exception:
            return False
        return True


class PathSink(ReportSink):
    """One Parquet folder per report under a root folder (local or shared FS).

    ``refresh`` keeps the names, order and types of an existing table's columns.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self, df: DataFrame, name: str) -> None:
        try:
            df.write.mode("errorifexists").parquet(self.path(name))
        except AnalysisException as err:
            if err.getCondition() not in ALREADY_EXISTS:
                raise
            raise ReportExistsError(f"report table {name} already exists") from err

    def refresh(self, df: DataFrame, name: str) -> None:
        if self.exists(df.sparkSession, name):
            try:
                df = df.to(self.read(df.sparkSession, name).schema)
            except AnalysisException as err:
                # A refresh that stopped leaves a folder without files, hence without a definition.
                if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)


class CatalogSink(ReportSink):
    """Managed tables in a catalog database.

    ``refresh`` inserts with overwrite into an existing table, which keeps the
    table's definition; a missing table is created from the DataFrame.
    """

    def __init__(self, database: str = "default"):
        self.database = database

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self.qualified(name))

    def create(self, df: DataFrame, name: str) -> None:
        if self.exists(df.sparkSession, name):
            raise ReportExistsError(f"report table {self.qualified(name)} already exists")
        df.write.mode("errorifexists").saveAsTable(self.qualified(name))

    def refresh(self, df: DataFrame, name: str) -> None:
        if self.exists(df.sparkSession, name):
            target = df.sparkSession.table(self.qualified(name))
            df.select(*target.columns).write.insertInto(self.qualified(name), overwrite=True)
        else:
            df.write.saveAsTable(self.qualified(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.qualified(name))
