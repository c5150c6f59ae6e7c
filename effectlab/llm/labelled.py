"""Labelled training rows for classifiers, as a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_checksum(doc_id: str = "doc_id") -> Column:
    """Unsigned CRC-32 of the id written as text; decides which rows a classifier never learns from."""
    return F.crc32(F.col(doc_id).cast("string"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    most: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``most`` labelled documents outside the held-out fold.

    The sample takes the documents with the smallest hashed ids, so it is the same
    in every run.  Null labels and ids do not count.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()
                     & (id_checksum() % folds != held_out))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The sample is bounded by ``most``, so it may be broadcast at any table size.
    return texts.join(F.broadcast(chosen), "doc_id")
