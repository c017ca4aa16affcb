"""Named reports on a directory of corpus tables. Texts, spans and ids are hashed with SHA-256 for comparing runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, jaccard, passages, tables
from shelfwise.llm.examples import is_held_out
from shelfwise.llm.neighbours import MultiIndex
from shelfwise.llm.pieces import Tokenizer
from shelfwise.llm.pii import PiiModel
from shelfwise.llm.pii_labelers import ENTITY_TYPES
from shelfwise.llm.quality import QualityModel
from shelfwise.llm.toxicity import ToxicityModel


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard.cluster_documents(tables.documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of emails, IP addresses, cards and phone numbers, and all its PII spans."""
    documents = tables.documents(spark, data_dir)
    type_names = F.lit([entity.name for entity in ENTITY_TYPES])

    def count_spans(name: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span.kind == name))
            .cast("bigint")
            .alias(f"n_{name}")
        )

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            text = F.concat_ws(":", span.kind, span.start, span.end)
            return F.struct(
                F.array_position(type_names, span.kind).alias("kind"),
                span.start,
                text.alias("text"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry)).text, ","
        )

    return documents.select(
        "doc_id", PiiModel.fit(documents).spans().alias("found")
    ).select(
        "doc_id",
        *(count_spans(entity.name) for entity in ENTITY_TYPES if entity.base),
        F.sha2(format_spans(F.filter("found", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-NN classifier; a score of 0.3 or higher means keep."""
    documents = tables.documents(spark, data_dir)
    model = QualityModel.fit(
        documents, tables.load_training_labels(spark, data_dir, "quality")
    )
    return _score_and_classify(documents, model.score(spark), 0.3)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    overlaps = decontamination.find_overlaps(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-word windows that also occur in an earlier document."""
    deduplicated = passages.remove_duplicate_passages(tables.documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its most toxic window; a score of 0.5 or higher means reject."""
    documents = tables.documents(spark, data_dir)
    model = ToxicityModel.fit(
        documents, tables.load_training_labels(spark, data_dir, "toxic")
    )
    return _score_and_classify(documents, model.score(spark), 0.5)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and summarize the token ids and decoded text."""
    return summarize_round_trip(
        Tokenizer(spark).round_trip(tables.documents(spark, data_dir))
    )


def summarize_round_trip(round_trip_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the token count, digests and ``extra_cols`` for each row of a tokenizer round trip."""
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = tables.embeddings(spark, data_dir)
    return MultiIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def _score_and_classify(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
