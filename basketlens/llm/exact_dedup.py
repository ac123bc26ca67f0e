"""Exact de-duplication with keyed streaming state.

Digests of all texts stream through an aggregation keyed by digest whose
state lives on disk (RocksDB) and never expires.  For each digest it retains
the row that stays (largest id, then stored position) with its content
locator, and the number of rows seen.  Rows that hit a known digest are then
compared with the retained row's full text, so a digest collision never
merges different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import located, materialize, stored
from basketlens.operators.prepare import checked_broadcast
from basketlens.sources.workspace import work_path
from basketlens.streaming.sources import BatchLog, run_to_end

#: Keep the state on disk, without reserving room ahead for each of many small stores.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def copy_groups(table: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256_hex) -> DataFrame:
    """Every row of ``table`` with the row that stays of its equal texts.

    Returns ``at`` (where the row is stored), ``id``, ``keep_id``,
    ``group_size``, ``kept`` and ``digest``.  Texts are equal when identical;
    a NULL text counts as empty.  The largest id stays (NULL is smallest); of
    repeated rows with that id exactly one does.  An empty table gives none.
    """
    texts = located(table).select(
        "at", F.col(f"row.`{id_col}`").alias("id"), F.coalesce(f"row.`{text_col}`", F.lit("")).alias("text")
    )
    texts = texts.withColumn("digest", digest(F.col("text")))
    rows = materialize(texts.drop("text"), "digests")
    groups = materialize(_keyed_state(rows).where("group_size > 1"), "copy-groups")

    hits = texts.join(checked_broadcast(groups), "digest")
    keepers = hits.where("at = keeper.at").select("digest", F.col("text").alias("kept_text"))
    differing = materialize(
        hits.join(keepers, "digest").where("text <> kept_text").select("at", "id", "digest", "text"), "collisions"
    )
    out = rows.join(checked_broadcast(groups), "digest", "left")
    if not differing.isEmpty():
        out = _split_collisions(out, differing)
    return out.select(
        "at",
        "id",
        F.when(F.col("keeper").isNull(), F.col("id")).otherwise(F.col("keeper.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keeper.at") == F.col("at"), F.lit(True)).alias("kept"),
        "digest",
    )


def drop_copies(table: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``table`` without the rows whose text another row keeps."""
    table = stored(table)
    dropped = copy_groups(table, id_col, text_col).where("not kept").select("at")
    dropped = materialize(dropped, "dropped-copies")
    return located(table).join(checked_broadcast(dropped), "at", "left_anti").select("row.*")


def _keyed_state(rows: DataFrame) -> DataFrame:
    """Stream written digest rows through the keyed state; its final content."""
    spark = rows.sparkSession
    path = rows.inputFiles()[0].rpartition("/")[0] if rows.inputFiles() else None
    keeper = F.max(F.struct("id", "at")).alias("keeper")
    size = F.count(F.lit(1)).alias("group_size")
    if path is None:
        return rows.groupBy("digest").agg(keeper, size)
    work = work_path(spark, "dedup-stream")
    log = BatchLog(f"{work}/changes")
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1000).parquet(path)
        query = (
            stream.groupBy("digest")
            .agg(keeper, size)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{work}/state")
            .trigger(availableNow=True)
            .foreachBatch(log.write)
            .start()
        )
        run_to_end(query)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return log.latest(spark, ["digest"])


def _split_collisions(rows: DataFrame, differing: DataFrame) -> DataFrame:
    """Give texts that only share a digest with the retained row their own groups."""
    own = differing.groupBy("digest", "text").agg(
        F.max(F.struct("id", "at")).alias("own_keeper"), F.count(F.lit(1)).alias("own_size")
    )
    own = differing.join(own, ["digest", "text"]).select("at", "own_keeper", "own_size")
    fewer = differing.groupBy("digest").agg(F.count(F.lit(1)).alias("others"))
    return rows.join(own, "at", "left").join(fewer, "digest", "left").select(
        "at",
        "id",
        "digest",
        F.coalesce("own_keeper", "keeper").alias("keeper"),
        F.coalesce("own_size", F.col("group_size") - F.coalesce("others", F.lit(0))).alias("group_size"),
    )
