"""Queries that merge CDC events and incremental deliveries into scratch copies of the ingested tables."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import upkeep
from shelfwise.jobs.replicas import ReviewReplica, TermIndex
from shelfwise.sources import delivery, tables
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import scratch_dir


def apply_review_changes(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge batches of CDC inserts, updates and deletes in arrival order and return the resulting reviews."""
    replica = ReviewReplica(spark, scratch_dir(spark, "reviews"))
    replica.initialize(tables.reviews(spark, data_dir))
    changes = tables.review_changes(spark, data_dir)
    boundaries = changes.approxQuantile(
        "change_id", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    for lower_bound, upper_bound in pairwise([-math.inf, *boundaries, math.inf]):
        replica.merge(
            changes.filter(
                (F.col("change_id") > lower_bound) & (F.col("change_id") <= upper_bound)
            )
        )
    return replica.reviews()


def incremental_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored term counts for changed reviews only, then recompute TF-IDF from the counts."""
    index = TermIndex(spark, scratch_dir(spark, "terms"))
    index.initialize(tables.reviews_for_tokenization(spark, data_dir))
    index.merge(tables.review_changes(spark, data_dir))
    return index.refresh_scores()


def merge_review_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a CSV delivery and return each review with its merge outcome."""
    warehouse = _create_warehouse("reviews", tables.reviews(spark, data_dir))
    return upkeep.merge_review_delivery(
        warehouse, delivery.review_records(spark, data_dir)
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a JSON delivery and return the listings that have a non-null ASIN, each with its merge outcome."""
    warehouse = _create_warehouse(
        "products", tables.products(spark, data_dir).dropna(subset=["asin"])
    )
    merged = upkeep.merge_catalog_delivery(
        warehouse, delivery.product_lines(spark, data_dir)
    )
    return merged.select(
        "asin",
        "title",
        "brand",
        "price",
        "description",
        "image_url",
        "categories",
        "related.also_bought",
        "outcome",
    )


def _create_warehouse(table_name: str, df: DataFrame) -> Warehouse:
    spark = df.sparkSession
    with Warehouse(spark, scratch_dir(spark, table_name)).commit() as warehouse:
        warehouse.replace(table_name, df)
    return warehouse
