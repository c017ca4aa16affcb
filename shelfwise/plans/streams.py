"""Queries that replay a table through a streaming job until all available input is processed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.replicas import BookRatings
from shelfwise.models.hashed_tfidf import HashedTfidf
from shelfwise.operators.prepare import filter_catalog_reviews
from shelfwise.session import with_capped_shuffle_partitions
from shelfwise.sources import delivery, tables
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import list_files, scratch_dir
from shelfwise.streaming import books, health, ingest, streaks, vocabulary
from shelfwise.streaming.runtime import replay

NUM_BATCHES = 3


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery's CSV files as a stream and return the valid, deduplicated reviews."""
    input_dir = f"{delivery.unpack(spark, data_dir, with_products=False)}/reviews"
    output_dir = scratch_dir(spark, "stream")
    files_per_batch = max(
        math.ceil(list_files(spark, input_dir).count() / NUM_BATCHES), 1
    )
    session = with_capped_shuffle_partitions(spark, files_per_batch)
    ingest.start_ingest(
        session, input_dir, output_dir, files_per_batch
    ).awaitTermination()
    return delivery.sound_reviews(ingest.read_ingested_records(spark, output_dir))


def stream_price_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between price and review length published after the final micro-batch."""
    output_dir = scratch_dir(spark, "stream")
    reviews = _replay_reviews(spark, data_dir, "asin", "review_text")
    books.start_correlation(
        reviews, tables.products(spark, data_dir), output_dir
    ).awaitTermination()
    return Warehouse(spark, output_dir).read("correlation")


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's count, document frequency (number of books) and IDF after the final micro-batch."""
    output_dir = scratch_dir(spark, "stream")
    vocabulary.start_vocabulary(
        _replay_reviews(spark, data_dir, "asin", "review_text"), output_dir
    ).awaitTermination()
    return vocabulary.read_vocabulary(Warehouse(spark, output_dir))


def stream_weekly_book_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review counts, ratings and lengths by book and event-time week, including late-arriving reviews."""
    output_dir = scratch_dir(spark, "stream")
    reviews = _replay_reviews(
        spark, data_dir, "asin", "overall", "review_text", "unix_review_time"
    )
    books.start_weekly_activity(reviews, output_dir).awaitTermination()
    return Warehouse(spark, output_dir).read("weekly_activity")


def stream_reviewer_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reviewer's activity into streaks of reviews under seven days apart and return the final state."""
    output_dir = scratch_dir(spark, "stream")
    reviews = _replay_reviews(
        spark, data_dir, "asin", "reviewer_id", "unix_review_time"
    )
    streaks.start_streaks(reviews, output_dir).awaitTermination()
    return Warehouse(spark, output_dir).read("streaks")


def stream_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's rating and mean review length after streaming inserts, updates, ASIN changes and deletes."""
    ratings = BookRatings(spark, scratch_dir(spark, "stream"))
    ratings.initialize(tables.reviews(spark, data_dir))
    books.start_replication(
        _replay_changes(spark, data_dir), ratings
    ).awaitTermination()
    return ratings.read()


def stream_hashed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the text of each incoming CDC event with a previously saved hashed TF-IDF model."""
    output_dir = scratch_dir(spark, "stream")
    corpus = filter_catalog_reviews(
        tables.reviews_for_tokenization(spark, data_dir),
        tables.products(spark, data_dir),
    )
    HashedTfidf.fit(corpus).save(f"{output_dir}/model")
    model = HashedTfidf.load(f"{output_dir}/model")
    ingest.start_scoring(
        _replay_changes(spark, data_dir), model, output_dir
    ).awaitTermination()
    return ingest.read_scored_changes(spark, output_dir)


def stream_site_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request counts, server errors and response times after the site log's final micro-batch."""
    output_dir = scratch_dir(spark, "stream")
    events = tables.site_log(spark, data_dir).select(
        "event_id", "logged_at", "status", "millis"
    )
    health.start_site_health(
        replay(events, "event_id", NUM_BATCHES), output_dir
    ).awaitTermination()
    return Warehouse(spark, output_dir).read("site_health")


def _replay_reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replay(
        tables.reviews(spark, data_dir).select("review_id", *columns),
        "review_id",
        NUM_BATCHES,
    )


def _replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(tables.review_changes(spark, data_dir), "change_id", NUM_BATCHES)
