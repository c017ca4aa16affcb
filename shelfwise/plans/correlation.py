"""Correlation queries for price and review length on the ingested tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import stats
from shelfwise.operators import books, correlation, robustness
from shelfwise.sources.tables import products, reviews, reviews_for_tokenization
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import scratch_dir


def corr_price_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between price and mean review length for listings with a positive price."""
    avg_lengths = books.average_lengths(reviews(spark, data_dir))
    return correlation.correlate(
        books.listing_observations(avg_lengths, products(spark, data_dir))
    )


def corr_complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation using only reviews with non-null text. Zero-priced books are included."""
    return correlation.correlate(_load_complete_review_observations(spark, data_dir))


def pearson_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sufficient statistics (count and five sums) for :func:`corr_complete_reviews`."""
    return correlation.moments(
        _load_complete_review_observations(spark, data_dir)
    ).select("n", *stats.SUM_COLUMNS)


def pearson_from_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the result of :func:`corr_complete_reviews` from its moment sums."""
    return (
        correlation.moments(_load_complete_review_observations(spark, data_dir))
        .select("n", "r_from_sums")
        .toDF("n", "r")
    )


def pearson_moments_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store moment sums by cohort (year of first review), then derive per-cohort and overall correlations."""
    with Warehouse(spark, scratch_dir(spark, "cohorts")).commit() as warehouse:
        warehouse.replace(
            "cohort_moments",
            correlation.cohort_moments(
                _load_complete_review_observations(spark, data_dir)
            ),
        )
    return correlation.cohort_correlations(warehouse.read("cohort_moments"))


def corr_one_review_per_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation before and after deduplicating reviews by book and reviewer."""
    return correlation.with_and_without_duplicates(
        reviews(spark, data_dir), products(spark, data_dir)
    )


def corr_by_length_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation for each length measure: spaces, words, terms and characters."""
    return correlation.by_length_rule(
        reviews_for_tokenization(spark, data_dir), products(spark, data_dir)
    )


def corr_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation within each catalog category."""
    return correlation.by_category(reviews(spark, data_dir), products(spark, data_dir))


def corr_at_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative correlation as of the end of each year."""
    return correlation.at_year_end(reviews(spark, data_dir), products(spark, data_dir))


def spearman_price_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation, which is robust to price outliers."""
    return correlation.spearman(_load_priced_books(spark, data_dir))


def book_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between book price, review length, rating, review count and sales rank."""
    return correlation.metric_matrix(
        reviews(spark, data_dir), products(spark, data_dir)
    )


def length_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median review length by price decile."""
    return correlation.length_by_price_decile(_load_priced_books(spark, data_dir))


def corr_influential_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 books with the largest leave-one-out influence on the correlation."""
    return robustness.find_influential_books(_load_priced_books(spark, data_dir))


def corr_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation with its bootstrap standard error and 95% confidence interval."""
    return robustness.compute_bootstrap_interval(_load_priced_books(spark, data_dir))


def review_length_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress mean review length on price, rating and log review count."""
    return robustness.fit_length_regression(_load_priced_books(spark, data_dir))


def _load_priced_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.priced_books(reviews(spark, data_dir), products(spark, data_dir))


def _load_complete_review_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.text_review_observations(
        reviews(spark, data_dir), products(spark, data_dir)
    )
