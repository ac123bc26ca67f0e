"""The text operators applied to the tables of a folder, each ``f(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.bpe import encode_documents
from basketlens.llm.embedding_join import near_duplicate_vectors
from basketlens.llm.exact_dedup import copy_groups
from basketlens.llm.hard_negatives import hard_negatives
from basketlens.llm.jaccard_join import near_duplicate_texts
from basketlens.llm.labelled import in_fold
from basketlens.llm.language_model import score_texts
from basketlens.llm.main_text import extract_main_text
from basketlens.llm.periodic_runs import find_periodic_runs
from basketlens.llm.quality import quality_report
from basketlens.llm.source_mix import mix_sources
from basketlens.llm.toxicity import toxicity_report
from basketlens.llm.training_order import write_training_shards
from basketlens.llm.warc import read_archives, write_archives
from basketlens.sources.workspace import work_path

WORD_BPE = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, octet_length(encode(coalesce(html, ''))) AS bytes FROM pages
), originals AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads
)
SELECT page_id,
       bytes AS payload_bytes,
       sha1(payload) AS payload_digest,
       CASE WHEN bytes >= 1000 AND page_id <> original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN bytes >= 1000 AND page_id <> original THEN original END AS refers_to
FROM originals
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 90 % alike."""
    found = near_duplicate_texts(_table(spark, data_dir, "documents"), words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources at weights 5, 2, 1, repeating, takes of every document."""
    taken = mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_epochs=3)
    return taken.select(F.col("id").alias("doc_id"), "size", "source", "source_size", "target", "taken")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order; where each document starts."""
    path = work_path(spark, "training-shards")
    return write_training_shards(_table(spark, data_dir, "documents"), path, _tokenizer_file(BYTE_RANKS))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_corpus(_table(spark, data_dir, "documents")).drop("ids")


def encode_corpus(docs: DataFrame) -> DataFrame:
    """Token ids of ``docs`` with the lower-casing word vocabulary, their number, and digests.

    ``ids_sha256`` is of the decimal ids joined by a space, ``decoded_sha256``
    of the text decoded from them.
    """
    return encode_documents(docs, _tokenizer_file(WORD_BPE), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of equally labelled embeddings with a cosine of at least 0.98."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.98)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    return toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    found = copy_groups(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    return quality_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as de-duplicated WARC archives and list the records read back."""
    path = work_path(spark, "warc")
    write_archives(_table(spark, data_dir, "pages"), path, min_bytes=1000)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a word-pair model; a fifth of them doesn't train it."""
    held_out = in_fold("doc_id", folds=5, fold=1)
    scores = score_texts(_table(spark, data_dir, "documents"), training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the five best positives of every hundredth vector."""
    return hard_negatives(vectors, anchors="vec_id % 100 = 0", positives=5, negatives=10, band=(30, 90))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one that repeats most, and digests.

    Of runs that repeat equally often the first counts, then that of the
    smaller period.  ``runs_sha256`` is of one line ``start,length,period`` for
    each run, ``collapsed_sha256`` of the text without the repeats.
    """
    most = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.try_element_at("runs", F.lit(1)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_periodic_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
