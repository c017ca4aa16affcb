"""Corpus preprocessing pipeline: filter toxic, duplicate and contaminated documents, mask PII, and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the labelled documents and
the benchmark. All stages except the last preserve the input columns, including any extra ones. Null and empty texts
are treated as clean, pass every filter and produce no tokens. Duplicate rows are reduced to one. Empty input
produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, jaccard, tables
from shelfwise.llm.batches import eager_shuffle_cleanup
from shelfwise.llm.pieces import Tokenizer
from shelfwise.llm.pii import PiiModel
from shelfwise.llm.queries import summarize_round_trip
from shelfwise.llm.toxicity import ToxicityModel
from shelfwise.storage import materialize_and_clean_up


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``."""
    model = ToxicityModel.fit(
        tables.documents(spark, sf_dir),
        tables.load_training_labels(spark, sf_dir, "toxic"),
    )
    return model.keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return jaccard.deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated_documents(
        docs, tables.benchmark(spark, sf_dir)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``, keeping all documents."""
    masked = docs.withColumn("text", PiiModel.fit(docs).masked())
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the IDs and the decoded text."""
    return summarize_round_trip(Tokenizer(spark).round_trip(docs), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = tables.documents(spark, sf_dir)
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
