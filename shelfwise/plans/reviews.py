"""Queries for review data quality, ratings and reviewer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import upkeep
from shelfwise.operators import coreviews, quality, ratings
from shelfwise.sources.tables import products, reviews, reviews_for_tokenization
from shelfwise.storage import scratch_dir


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reviews into valid and invalid sets and return one row per validation failure."""
    output_dir = scratch_dir(spark, "validation")
    warehouse = upkeep.validate_reviews(
        reviews_for_tokenization(spark, data_dir), products(spark, data_dir), output_dir
    )
    return warehouse.read("faulty_reviews").select(
        "review_id", F.explode("faults").alias("fault")
    )


def latest_review_per_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the latest for each book and reviewer."""
    return quality.get_latest_per_reviewer(
        reviews(spark, data_dir).select(
            "review_id",
            "asin",
            "reviewer_id",
            "overall",
            "review_text",
            "unix_review_time",
        )
    )


def pasted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewers who cross-post the same text to multiple books."""
    return quality.find_cross_posted_reviews(reviews_for_tokenization(spark, data_dir))


def book_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating summary shown on each catalog book's page."""
    return ratings.rating_summary(reviews(spark, data_dir), products(spark, data_dir))


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most helpful reviews of each book."""
    return ratings.most_helpful(reviews(spark, data_dir))


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reviewer's activity, review length, helpfulness and deviation from other reviewers' ratings."""
    return ratings.reviewer_profiles(reviews(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly review count and mean rating for each book."""
    return ratings.monthly_trend(reviews(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seven-day window with the most reviews for each book, to help detect review campaigns."""
    return ratings.find_review_bursts(reviews(spark, data_dir))


def debiased_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust book ratings for reviewer bias and small sample sizes."""
    return ratings.debiased_ratings(reviews(spark, data_dir))


def co_reviewed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-reviewed books for each book."""
    return coreviews.top_co_reviewed_books(reviews(spark, data_dir))
