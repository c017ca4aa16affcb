"""Streaming queries that incrementally update book metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions import stats
from shelfwise.functions.reviews import rating, utc_date
from shelfwise.functions.text import null_safe_review_length
from shelfwise.jobs.replicas import ReviewReplica
from shelfwise.jobs.report import publish_report
from shelfwise.operators import books, prepare
from shelfwise.sources.warehouse import Warehouse
from shelfwise.storage import materialize, scratch_scope
from shelfwise.streaming import runtime


def start_correlation(
    reviews: DataFrame, products: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the ``correlation`` between price and review length after every batch. ``products`` is static.

    Price sums are aggregated per book once. Each batch then updates the stored ``sums`` by adding the new
    contributions of the changed books and retracting their previous ones.
    """

    def write_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        signed_df = updates_df.withColumn("sign", F.lit(1))
        if "sums" in warehouse:
            previous_df = warehouse.read_matching(
                "book_lengths", updates_df.select("asin")
            )
            signed_df = signed_df.union(previous_df.withColumn("sign", F.lit(-1)))
        else:
            warehouse.replace("book_prices", _aggregate_price_sums(products))
        contributions = _compute_moment_deltas(
            signed_df.join(
                warehouse.read_matching("book_prices", updates_df.select("asin")),
                "asin",
                "left",
            )
        )
        if "sums" in warehouse:
            contributions = contributions.union(warehouse.read("sums"))
        sums = warehouse.replace(
            "sums",
            contributions.agg(
                *(F.sum(name).alias(name) for name in contributions.columns)
            ).fillna(0),
        )
        warehouse.upsert("book_lengths", updates_df, ["asin"])
        r = F.when(_has_variance("x") & _has_variance("y"), stats.pearson_from_sums())
        publish_report(
            warehouse, "correlation", sums.select("reviews_seen", "n", r.alias("r"))
        )

    return runtime.commit_each_batch(
        books.average_lengths(reviews), output, write_batch, interval
    )


def start_weekly_activity(
    reviews: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_activity`` per book and UTC week (Monday to Sunday). Late reviews update their original week."""
    key_cols = ["asin", "week_start"]
    weekly_activity = (
        reviews.withColumn("week_start", F.trunc(utc_date(), "week"))
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("reviews"),
            F.avg(rating()).alias("mean_rating"),
            F.avg(null_safe_review_length()).alias("avg_length"),
        )
    )
    return runtime.commit_each_batch(
        weekly_activity,
        output,
        lambda warehouse, batch_df: warehouse.upsert(
            "weekly_activity", batch_df, key_cols
        ),
        interval,
    )


def start_replication(
    changes: DataFrame, replica: ReviewReplica, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of review changes into an initialized replica. Replaying a batch is idempotent."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(changes.sparkSession):
            replica.merge(batch_df)

    writer = changes.writeStream.foreachBatch(merge_batch)
    return runtime.start(changes.sparkSession, writer, replica.warehouse.path, interval)


def _aggregate_price_sums(products: DataFrame) -> DataFrame:
    price = F.col("price").cast("double")
    sums = (
        prepare.clean_prices(products)
        .groupBy("asin")
        .agg(F.count("*"), F.sum(price), F.sum(price * price))
    )
    return sums.toDF("asin", "listings", "prices", "squared_prices")


def _compute_moment_deltas(signed_df: DataFrame) -> DataFrame:
    """Compute each book's contribution to the sums. A ``sign`` of -1 retracts it; magnitudes always accumulate."""
    sign, y = F.col("sign"), F.col("avg_length")
    n, x, xx = (sign * F.col(name) for name in ("listings", "prices", "squared_prices"))
    deltas = [
        sign * F.col("reviews"),
        n,
        x,
        n * y,
        x * y,
        xx,
        n * y * y,
        F.abs(xx),
        F.abs(n * y * y),
    ]
    return signed_df.select(*deltas).toDF(
        "reviews_seen", "n", *stats.SUM_COLUMNS, "magnitude_x", "magnitude_y"
    )


def _has_variance(variable: str) -> Column:
    """Check whether a variable's variance exceeds the floating-point error its sums may have accumulated."""
    n, total = F.col("n"), F.col(f"sum_{variable}")
    return n * F.col(f"sum_{variable}{variable}") - total * total > 1e-13 * n * F.col(
        f"magnitude_{variable}"
    )
