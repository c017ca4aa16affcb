"""Labelled training data for classifiers: a fixed 20% holdout split and a bounded sample of the remaining rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def sample_order() -> list[Column]:
    """Return sort keys for a deterministic, pseudorandom ordering of documents."""
    return [F.xxhash64("doc_id"), F.col("doc_id")]


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one ``label`` per ``doc_id``. Labels other than 0 and 1 are dropped; conflicts resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample(df: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """Return the ``limit`` rows with the smallest key hashes. Most other rows are filtered out before the sort."""
    normalised_hash = F.xxhash64(key) / 2.0**64 + 0.5
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(normalised_hash <= fraction)
        .orderBy(F.xxhash64(key), key)
        .limit(limit)
    )


def join_texts(sampled_labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one (``doc_id``, ``label``, ``text``) row for each row of a :func:`sample` with a matching document."""
    joined = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return joined.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
