"""Sessionize each reviewer's activity into streaks: runs of consecutive reviews less than a given gap apart.

Time is divided into slots the length of the gap, so a reviewer's reviews in one slot always share a streak. The query
aggregates by reviewer, slot and book, and after each batch merges the affected reviewers' slots into streaks.
This lets a late review merge two existing streaks, and limits a task to one row per slot even for the most active
reviewer. Built-in session windows would hold all of a streak's books in a single state row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.reviews import SECONDS_PER_DAY
from shelfwise.operators.joins import lookup
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import materialize
from shelfwise.streaming import runtime

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def start_streaks(
    reviews: DataFrame,
    output: str,
    gap: int = SECONDS_PER_WEEK,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``streaks``. A review less than ``gap`` seconds after the reviewer's previous one extends a streak."""
    key_cols = ["reviewer_id", "slot", "asin"]
    review_time = F.col("unix_review_time")
    activity = (
        reviews.dropna(subset=["reviewer_id", "unix_review_time"])
        .withColumn("slot", F.floor(review_time / gap))
        .groupBy(*key_cols)
        .agg(
            F.min(review_time).alias("first_time"),
            F.max(review_time).alias("last_time"),
            F.count("*").alias("reviews"),
        )
    )

    def write_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        affected_reviewers = warehouse.upsert("activity", batch_df, key_cols).select(
            "reviewer_id"
        )
        reviewer_activity = materialize(
            warehouse.read_matching("activity", affected_reviewers)
        )
        warehouse.upsert(
            "streaks",
            _sessionize(reviewer_activity, gap),
            ["reviewer_id"],
            unique=False,
        )

    return runtime.commit_each_batch(activity, output, write_batch, interval)


def _sessionize(activity: DataFrame, gap: int) -> DataFrame:
    reviewer_window = Window.partitionBy("reviewer_id").orderBy("slot")
    continues_streak = (
        F.try_subtract("first_time", F.lag("last_time").over(reviewer_window)) < gap
    )
    slots = (
        activity.groupBy("reviewer_id", "slot")
        .agg(*_time_range_aggregates())
        .withColumn("starts", F.when(continues_streak, 0).otherwise(1))
        .select(
            "reviewer_id", "slot", F.sum("starts").over(reviewer_window).alias("streak")
        )
    )
    return (
        lookup(activity, slots, ["reviewer_id", "slot"])
        .groupBy("reviewer_id", "streak")
        .agg(
            *_time_range_aggregates(),
            F.sum("reviews").alias("reviews"),
            F.count_distinct("asin").alias("books"),
        )
        .drop("streak")
    )


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
