"""Readers for the source tables in a data directory, stored as ``<name>.parquet`` paths or warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import schemas
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import exists, spread


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews table, one row per review."""
    return _read_table(spark, data_dir, "reviews", schemas.REVIEW_FIELDS)


def reviews_for_tokenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews, repartitioning if needed so that tokenization uses all cores."""
    return spread(reviews(spark, data_dir), "review_id")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog, one row per listing. A book may have several listings."""
    return _read_table(spark, data_dir, "products", schemas.PRODUCT_FIELDS)


def review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review change feed, one row per delivered insert, update or delete."""
    return _read_table(spark, data_dir, "review_changes", schemas.CHANGE_FIELDS)


def review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an archived review feed, one row per raw CSV record."""
    return _read_table(spark, data_dir, "review_records", schemas.REVIEW_RECORD_FIELDS)


def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an archived catalog feed, one row per raw JSON line."""
    return _read_table(spark, data_dir, "product_lines", schemas.PRODUCT_LINE_FIELDS)


def review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw review CSV data that has not been assembled into records, one row per line."""
    return _read_table(spark, data_dir, "review_dump", schemas.PRODUCT_LINE_FIELDS)


def site_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site's visitor log, one row per delivered event. Events may be duplicated."""
    return _read_table(spark, data_dir, "site_log", schemas.SITE_LOG_FIELDS)


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read visitors' search phrases, one row per search."""
    return _read_table(spark, data_dir, "search_phrases", schemas.SEARCH_PHRASE_FIELDS)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site's activity log. The schema is inferred because timestamps may or may not have a time zone."""
    return spark.read.parquet(f"{data_dir}/events.parquet")


def has(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``data_dir``."""
    return exists(spark, f"{data_dir}/{name}.parquet") or name in Warehouse(
        spark, data_dir
    )


def _read_table(
    spark: SparkSession, data_dir: str, name: str, fields: Mapping[str, str]
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if name in warehouse:
        return warehouse.read(name).select(*fields)
    return spark.read.schema(schemas.to_ddl(fields)).parquet(
        f"{data_dir}/{name}.parquet"
    )
