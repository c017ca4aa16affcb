"""Readers for the corpus tables in a data directory. Each table is a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.examples import is_held_out


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``), which must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table (``vec_id``, ``embedding``)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels table, excluding the 20% held-out split."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )
