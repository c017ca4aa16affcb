"""Sessionization, funnel analysis and referral attribution over the site's activity log.

Rows that share an ``event_id`` are duplicates, and events are ordered by time and then by ID. The log is skewed:
a crawler may produce a third of all events, so a visitor's events are never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.reviews import utc_date, utc_epoch_day
from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import with_exclusive_prefix_sum
from shelfwise.storage import materialize

_MICROS_PER_SECOND = 1_000_000


def compute_daily_funnel(event_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Count visits by UTC start date, and how many reach each step of the search, view and review funnel.

    A visit ends after ``gap_minutes`` of inactivity. Events are bucketed into time slots of that length. A visitor's
    events in one slot always belong to the same visit, so only the slots need to be sorted.
    """
    gap_micros = gap_minutes * 60 * _MICROS_PER_SECOND
    visit_keys = ["visitor_id", "visit"]
    events = materialize(
        _deduplicate_events(
            event_log.dropna(subset="visitor_id"), "visitor_id", "event_type", "asin"
        )
        .withColumn("time", F.unix_micros("logged_at"))
        .withColumn("slot", F.col("time") - F.pmod("time", gap_micros))
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    slots = materialize(
        events.groupBy("visitor_id", "slot")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("events"),
            F.min(_event_sort_key_if("search")).alias("first_search"),
        )
        .withColumn(
            "starts",
            F.when(
                F.col("first_time") - F.lag("last_time").over(visitor_window)
                < gap_micros,
                0,
            ).otherwise(1),
        )
        .withColumn("visit", F.sum("starts").over(visitor_window))
        .withColumn(
            "first_search", F.min("first_search").over(Window.partitionBy(*visit_keys))
        )
    )

    search_visit_slots = slots.dropna(subset="first_search").select(
        *visit_keys, "slot", "first_search"
    )
    visits_with_views = (
        lookup(events.dropna(subset="asin"), search_visit_slots, ["visitor_id", "slot"])
        .filter(_event_sort_key() > F.col("first_search"))
        .groupBy(*visit_keys, "asin")
        .agg(
            F.min(_event_sort_key_if("view")).alias("first_view"),
            F.max(_event_sort_key_if("review")).alias("last_review"),
        )
        .dropna(subset="first_view")
        .groupBy(*visit_keys)
        .agg(
            F.count_if(F.col("last_review") > F.col("first_view")).alias(
                "reviewed_books"
            )
        )
    )
    visits = slots.groupBy(*visit_keys).agg(
        utc_date(F.min("first_time") / _MICROS_PER_SECOND).alias("visit_date"),
        ((F.max("last_time") - F.min("first_time")) / _MICROS_PER_SECOND).alias(
            "seconds"
        ),
        F.sum("events").alias("events"),
        F.min("first_search").alias("first_search"),
    )
    return (
        visits.join(visits_with_views, visit_keys, "left")
        .groupBy("visit_date")
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.sum("events").alias("events"),
            F.avg("seconds").alias("mean_seconds"),
            F.count("first_search").alias("searched"),
            F.count("reviewed_books").alias("viewed"),
            F.count_if(F.col("reviewed_books") > 0).alias("reviewed"),
        )
    )


def attribute_referrals(
    event_log: DataFrame, reviews: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """For each review, count its author's views of the book and find the first-touch and last-touch referrers.

    Includes views on the review day and the ``lookback_days`` before it. Views and reviews are aggregated by day
    and joined within bins the size of that window, which bounds the range join's fan-out.
    """
    join_keys = ["reviewer_id", "asin"]
    day = F.col("day").cast("bigint")
    bin_size = lookback_days + 1
    daily_views = (
        _attribute_views(event_log)
        .groupBy(*join_keys, utc_epoch_day(F.unix_seconds("logged_at")).alias("day"))
        .agg(
            F.count("*").alias("views"),
            F.count_if("signed_out").alias("signed_out_views"),
            F.min_by("referrer", _event_sort_key()).alias("first_referrer"),
            F.max_by("referrer", _event_sort_key()).alias("last_referrer"),
        )
    )
    dated_reviews = reviews.select(
        "review_id", *join_keys, utc_epoch_day().alias("review_day")
    ).dropna()
    review_days = (
        dated_reviews.drop("review_id")
        .distinct()
        .withColumn("period", F.floor(F.col("review_day") / bin_size))
    )
    attributions = (
        daily_views.withColumn(
            "period",
            F.explode(
                F.sequence(
                    F.floor(day / bin_size), F.floor((day + lookback_days) / bin_size)
                )
            ),
        )
        .join(review_days, [*join_keys, "period"])
        .filter(F.col("review_day").between(day, day + lookback_days))
        .groupBy(*join_keys, "review_day")
        .agg(
            F.sum("views").alias("views"),
            F.sum("signed_out_views").alias("signed_out_views"),
            F.min_by("first_referrer", "day").alias("first_referrer"),
            F.max_by("last_referrer", "day").alias("last_referrer"),
            F.max(F.col("review_day") - F.col("day")).alias("days_before"),
        )
    )
    return lookup(dated_reviews, attributions, [*join_keys, "review_day"]).drop(
        *join_keys, "review_day"
    )


def _attribute_views(event_log: DataFrame) -> DataFrame:
    """Return book views by known reviewers, attributing ``signed_out`` views to the visitor's next signed-in user."""
    is_view = (F.col("event_type") == "view") & F.isnotnull("asin")
    is_signed_in = F.isnotnull("reviewer_id")
    columns = ["visitor_id", "reviewer_id", "event_type", "asin", "referrer"]
    events = materialize(
        _deduplicate_events(event_log.filter(is_view | is_signed_in), *columns)
    )
    # Join on the count of earlier signed-in events, which a signed-out event shares with the next signed-in one.
    visitor_events = events.dropna(subset="visitor_id")
    with_counts = with_exclusive_prefix_sum(
        visitor_events,
        ["logged_at", "event_id"],
        ["visitor_id"],
        is_signed_in.cast("int"),
    )
    with_counts = materialize(with_counts)
    identities = with_counts.filter(is_signed_in).select(
        "visitor_id", "before", "reviewer_id"
    )
    backfilled_views = lookup(
        with_counts.filter(~is_signed_in).drop("reviewer_id"),
        identities,
        ["visitor_id", "before"],
    ).drop("before")
    signed_in_views = events.filter(is_view & is_signed_in).withColumn(
        "signed_out", F.lit(False)
    )
    return signed_in_views.unionByName(
        backfilled_views.withColumn("signed_out", F.lit(True))
    )


def _deduplicate_events(event_log: DataFrame, *columns: str) -> DataFrame:
    return (
        event_log.dropna(subset="logged_at")
        .select("event_id", "logged_at", *columns)
        .distinct()
    )


def _event_sort_key() -> Column:
    return F.struct("logged_at", "event_id")


def _event_sort_key_if(event_type: str) -> Column:
    return F.when(F.col("event_type") == event_type, _event_sort_key())
