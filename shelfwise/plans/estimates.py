"""Approximate aggregations using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import sketches
from shelfwise.sources.tables import products, reviews, reviews_for_tokenization
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import scratch_dir


def approx_reviewers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per category and year, then estimate distinct reviewers per year and merged across years."""
    reviewer_sketches = sketches.reviewer_sketches(
        reviews(spark, data_dir), products(spark, data_dir)
    )
    with Warehouse(spark, scratch_dir(spark, "sketches")).commit() as warehouse:
        warehouse.replace("reviewer_sketches", reviewer_sketches)
    return sketches.estimate_distinct_reviewers(warehouse.read("reviewer_sketches"))


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each term's document frequency (number of books) and IDF."""
    return sketches.document_frequency(reviews_for_tokenization(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length percentiles for each star rating."""
    return sketches.estimate_length_quantiles(reviews(spark, data_dir))
