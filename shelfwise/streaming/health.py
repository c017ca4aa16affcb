"""Hourly traffic, server error and latency metrics, updated incrementally from the site log.

Latencies are counted in a log-scale histogram whose bucket bounds grow by 1.5%. This caps state at 1,500 rows per
hour regardless of traffic, and limits percentile error to one bucket width regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import runtime

_BUCKET_RATIO = 1.015
_SECONDS_PER_HOUR = 3600


def start_site_health(
    events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``site_health`` per UTC hour. Events are deduplicated, and late events update their original hour."""
    epoch_seconds = F.unix_seconds("logged_at")
    latency_ms = F.when(F.col("millis") >= 0, F.col("millis"))
    hour_start = F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, _SECONDS_PER_HOUR)
    ).alias("hour_start")
    timestamped_events = events.select(
        "event_id", "logged_at", "status", "millis"
    ).dropna(subset="logged_at")
    histogram = (
        runtime.deduplicate_stream(timestamped_events, ["event_id"])
        .groupBy(
            hour_start, F.floor(F.log(_BUCKET_RATIO, latency_ms + 1.0)).alias("bucket")
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status").between(500, 599)).alias("errors"),
            F.min(latency_ms).alias("millis"),
        )
    )

    def write_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        affected_hours = warehouse.upsert(
            "response_times", batch_df, ["hour_start", "bucket"]
        ).select("hour_start")
        warehouse.upsert(
            "site_health",
            _aggregate_hourly_metrics(
                warehouse.read_matching("response_times", affected_hours)
            ),
            ["hour_start"],
        )

    return runtime.commit_each_batch(histogram, output, write_batch, interval)


def _aggregate_hourly_metrics(histogram: DataFrame) -> DataFrame:
    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("up_to") >= percent * F.col("timed"), F.col("millis"))
        )

    hour_window = Window.partitionBy("hour_start")
    sample_count = F.sum(F.when(F.isnotnull("millis"), F.col("requests")))
    return (
        histogram.withColumns(
            {
                "up_to": sample_count.over(hour_window.orderBy("bucket")),
                "timed": sample_count.over(hour_window),
            }
        )
        .groupBy("hour_start")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            percentile(50).alias("median_millis"),
            percentile(95).alias("p95_millis"),
        )
    )
