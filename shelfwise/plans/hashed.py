"""Hashed TF-IDF queries on the non-null review text of catalog books, with vectors exploded to one row per bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.models.hashed_tfidf import (
    DEFAULT_NUM_FEATURES,
    LARGE_NUM_FEATURES,
    HashedTfidf,
    explode_buckets,
    collision_report,
    count_tokens,
    tokenize,
)
from shelfwise.operators.prepare import filter_catalog_reviews
from shelfwise.sources.tables import products, reviews_for_tokenization
from shelfwise.storage import materialize, scratch_dir


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review and tokenize it on whitespace."""
    return tokenize(_load_corpus(spark, data_dir)).select("review_id", "asin", "tokens")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's term frequencies in 20 hash buckets."""
    return explode_buckets(
        count_tokens(_load_corpus(spark, data_dir)), "review_id", "asin"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the 20-bucket model, then return its IDF weights."""
    model_path = f"{scratch_dir(spark, 'idf')}/model"
    HashedTfidf.fit(_load_corpus(spark, data_dir)).save(model_path)
    return HashedTfidf.load(model_path).bucket_weights(spark)


def hashed_tfidf(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Compute each review's token counts and TF-IDF weights in ``width`` hash buckets (20 by default)."""
    token_counts = materialize(
        count_tokens(_load_corpus(spark, data_dir), width).select(
            "review_id", "asin", "counts"
        )
    )
    return explode_buckets(
        HashedTfidf.fit_counts(token_counts, width).idf.transform(token_counts),
        "review_id",
        "asin",
    )


def hashed_tfidf_wide(
    spark: SparkSession, data_dir: str, width: int = LARGE_NUM_FEATURES
) -> DataFrame:
    """Compute sparse TF-IDF vectors with enough features for downstream models (262,144 by default)."""
    return hashed_tfidf(spark, data_dir, width)


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token hash collisions at three vector sizes to help choose the number of features."""
    return collision_report(_load_corpus(spark, data_dir))


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_catalog_reviews(
        reviews_for_tokenization(spark, data_dir), products(spark, data_dir)
    )
