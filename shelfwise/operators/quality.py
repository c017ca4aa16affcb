"""Review data quality: validation, deduplication and cross-post detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.functions.reviews import (
    rating,
    utc_date,
    parse_votes,
    format_review_date,
)
from shelfwise.operators.joins import lookup, lookup_unique
from shelfwise.operators.prepare import distinct_catalog_asins


def with_validation_errors(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``faults``, the names of the validation rules a review fails. It is empty for a valid review."""
    error_conditions = {
        "no_asin": _is_missing("asin"),
        "no_reviewer": _is_missing("reviewer_id"),
        "no_text": _is_missing("review_text"),
        "unknown_book": ~_is_missing("asin") & F.col("_listed").isNull(),
        "bad_rating": rating().isNull(),
        "bad_votes": parse_votes()[1].isNull(),
        "bad_date": F.coalesce(
            F.col("review_time") != format_review_date(utc_date()), F.lit(True)
        ),
    }
    errors = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in error_conditions.items())
        )
    )
    catalog_asins = distinct_catalog_asins(products).withColumn("_listed", F.lit(True))
    return lookup(reviews, catalog_asins, "asin", "left").select(
        *reviews.columns, errors.alias("faults")
    )


def review_dedup_key() -> list[Column]:
    """Return the deduplication key of book and reviewer. A review with a null in either forms its own group."""
    has_null_key = F.col("asin").isNull() | F.col("reviewer_id").isNull()
    return [
        F.col("asin"),
        F.col("reviewer_id"),
        F.when(has_null_key, F.col("review_id")).alias("lone_id"),
    ]


def recency_sort_key() -> Column:
    """Return a sort key that orders reviews by timestamp (nulls first), then by id."""
    return F.struct("unix_review_time", "review_id")


def get_latest_per_reviewer(reviews: DataFrame) -> DataFrame:
    """Return the latest review per reviewer and book, with counts of ``versions`` and ``distinct_texts``.

    Deduplication runs on ids and digests, so the texts are shuffled at most once.
    """
    latest = (
        reviews.withColumn("digest", text.digest("review_text"))
        .groupBy(*review_dedup_key())
        .agg(
            F.max(recency_sort_key())["review_id"].alias("review_id"),
            F.count("*").alias("versions"),
            F.count_distinct("digest").alias("distinct_texts"),
        )
    )
    return lookup_unique(
        reviews, latest.select("review_id", "versions", "distinct_texts"), "review_id"
    )


def find_cross_posted_reviews(reviews: DataFrame) -> DataFrame:
    """Find texts that one reviewer posted for multiple books, ignoring case, whitespace and punctuation."""
    fingerprints = (
        reviews.dropna(subset=["asin", "reviewer_id"])
        .filter(text.has_terms())
        .withColumn("words", text.extract_case_sensitive_terms())
        .select(
            "review_id",
            "reviewer_id",
            "asin",
            F.size("words").alias("terms"),
            text.digest(F.lower(F.array_join("words", " "))).alias("wording"),
        )
    )
    return (
        fingerprints.groupBy("reviewer_id", "wording", "terms")
        .agg(
            F.min("review_id").alias("first_review_id"),
            F.count("*").alias("reviews"),
            F.count_distinct("asin").alias("books"),
        )
        .filter(F.col("books") >= 2)
        .select("first_review_id", "reviewer_id", "reviews", "books", "terms")
    )


def _is_missing(column: str) -> Column:
    return F.col(column).isNull() | (F.col(column) == "")
