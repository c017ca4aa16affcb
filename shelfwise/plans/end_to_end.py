"""End-to-end analytics jobs that read the archived delivery files and write to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import analytics, landing
from shelfwise.models.hashed_tfidf import HashedTfidf, explode_buckets
from shelfwise.operators.prepare import filter_catalog_reviews
from shelfwise.operators.ranking import with_exclusive_prefix_sum
from shelfwise.sources import delivery, tables
from shelfwise.sources.review_csv import HEADER
from shelfwise.storage import scratch_dir


def price_length_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and mean review length from raw files."""
    warehouse = analytics.price_length_correlation(
        spark, delivery.unpack(spark, data_dir), _create_output_dir(spark)
    )
    return warehouse.read("correlation")


def complete_review_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation for reviews with text from raw files, cross-checked against its moment sums."""
    warehouse = analytics.complete_review_correlation(
        spark, delivery.unpack(spark, data_dir), _create_output_dir(spark)
    )
    return warehouse.read("complete_correlation").drop("agrees")


def book_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact TF-IDF for each book and term from raw files."""
    input_dir = delivery.unpack(spark, data_dir, with_products=False)
    warehouse = analytics.book_tfidf(spark, input_dir, _create_output_dir(spark))
    return warehouse.read("tfidf").select(
        "asin", "term", "tf", "docs_with_term", "idf", "tfidf"
    )


def hashed_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bucket TF-IDF vector for each review of a catalog book from raw files."""
    warehouse = analytics.hashed_tfidf(
        spark, delivery.unpack(spark, data_dir), _create_output_dir(spark)
    )
    return explode_buckets(warehouse.read("review_vectors"), "review_id", "asin")


def score_review_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a hashed TF-IDF model on the ingested reviews, then score new reviews from raw files."""
    model_path = f"{scratch_dir(spark, 'idf')}/model"
    corpus = filter_catalog_reviews(
        tables.reviews_for_tokenization(spark, data_dir),
        tables.products(spark, data_dir),
    )
    HashedTfidf.fit(corpus).save(model_path)
    input_dir = delivery.unpack(spark, data_dir, with_products=False)
    warehouse = analytics.score_delivery(
        spark, model_path, input_dir, _create_output_dir(spark)
    )
    return explode_buckets(warehouse.read("review_vectors"), "review_id", "asin")


def sample_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the hashed TF-IDF model on a sample of 100 reviews round-tripped through CSV."""
    reviews = tables.reviews(spark, data_dir)
    products = tables.products(spark, data_dir)
    warehouse = analytics.run_sample_trial(reviews, products, _create_output_dir(spark))
    return explode_buckets(warehouse.read("sample_vectors"), "review_id", "asin")


def resumable_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, price correlation and TF-IDF as one resumable pipeline and return a summary row."""
    return analytics.run_all(spark, data_dir, _create_output_dir(spark)).read("summary")


def archive_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw files into records with their file name and position, without reading a whole file in one task."""
    archive = landing.archive_delivery(
        spark, delivery.unpack(spark, data_dir), _create_output_dir(spark)
    )
    review_records = (
        archive.read("review_records")
        .filter(F.col("raw_text") != HEADER)
        .withColumn("dataset", F.lit("reviews"))
    )
    all_records = review_records.union(
        archive.read("product_lines").withColumn("dataset", F.lit("products"))
    )
    # Each source file unpacks to a partition directory named after it, containing part files with headers.
    encoded_name = F.regexp_replace(
        F.regexp_extract("file_name", "/file_name=([^/]*)/[^/]*$", 1), r"\+", "%252B"
    )
    with_file_name = all_records.withColumn(
        "file_name", F.url_decode(F.url_decode(encoded_name))
    )
    with_offset = with_exclusive_prefix_sum(
        with_file_name, ["record_no"], ["dataset", "file_name"]
    )
    return with_offset.select(
        "dataset", "file_name", (F.col("before") + 1).alias("place"), "raw_text"
    )


def _create_output_dir(spark: SparkSession) -> str:
    return scratch_dir(spark, "results")
