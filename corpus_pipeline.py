"""Clean, de-duplicate, mix and tokenize a corpus of documents.

Each stage takes (spark, docs, data_dir) and returns a table that is written
as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.exact_dedup import drop_copies
from basketlens.llm.jaccard_join import drop_near_duplicates
from basketlens.llm.queries import encode_corpus
from basketlens.llm.source_mix import mixed_rows
from basketlens.llm.tables import materialize
from basketlens.llm.toxicity import drop_toxic


def long_rows(spark: SparkSession) -> None:
    """Set the session up for rows of long text: small batches on their way to and from Python."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic; the labels of ``data_dir`` train the score."""
    long_rows(spark)
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the largest id."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is 80 % alike in five-word shingles: the smallest id."""
    return drop_near_duplicates(docs, words=5, percent=80)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; the last of a source is cut to its budget."""
    return mixed_rows(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their number and digests."""
    long_rows(spark)
    return encode_corpus(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact dedup", without_exact_copies),
    ("near-duplicate join", without_near_copies),
    ("source mix", mixed_to_weights),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
