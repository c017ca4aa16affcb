"""The cleaning, join and aggregation steps used by the analyses, exposed as standalone queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import text
from shelfwise.operators import books, prepare
from shelfwise.sources.tables import products, reviews


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, ASIN and text of each review."""
    return prepare.select_review_texts(reviews(spark, data_dir))


def fill_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null ASINs and review text with empty strings."""
    return prepare.fill_null_text(project_reviews(spark, data_dir))


def filter_complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with non-null text."""
    return prepare.filter_reviews_with_text(project_reviews(spark, data_dir))


def drop_incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ASIN and price of listings where both are non-null."""
    return prepare.filter_complete_listings(products(spark, data_dir)).select(
        "asin", "price"
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose price is finite and positive after casting to a 32-bit float."""
    return prepare.clean_prices(products(spark, data_dir))


def catalogued_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with non-null text whose book is in the catalog, one row per review."""
    return prepare.filter_catalog_reviews(
        reviews(spark, data_dir), products(spark, data_dir)
    )


def join_reviews_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review with non-null text to the title and price of every priced listing with the same ASIN."""
    return prepare.join_reviews_with_listings(
        reviews(spark, data_dir), products(spark, data_dir)
    )


def concat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each catalog book's review text in chunks of 1,000 reviews."""
    return prepare.concat_reviews(reviews(spark, data_dir), products(spark, data_dir))


def review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's length as the number of spaces plus one, or 1 if the text is null."""
    return reviews(spark, data_dir).select(
        "review_id", "asin", text.null_safe_review_length().alias("review_length")
    )


def avg_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean review length per book."""
    return books.average_lengths(reviews(spark, data_dir))


def join_price_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price correlation input by joining each listing with a valid price to its mean review length."""
    return books.listing_observations(
        avg_review_length(spark, data_dir), products(spark, data_dir)
    )


def avg_length_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length of reviews with non-null text for each book and distinct finite price."""
    observations = books.text_review_observations(
        reviews(spark, data_dir), products(spark, data_dir)
    )
    return observations.select("asin", "price", "avg_length")
