"""Labelled samples for fitting text classifiers, and their held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id written as text falls in ``fold`` of ``folds``; a NULL id never does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, max_docs: int
) -> DataFrame:
    """(doc_id, text, label) of about ``max_docs`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, so reruns agree.  Documents
    without a label, id or text are left out; of repeated rows one counts.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold("doc_id", folds, held_out))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    share = min(1.0, max_docs / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
