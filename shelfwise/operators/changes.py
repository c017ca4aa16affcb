"""Apply change data capture (CDC) events and batch upserts to stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import lookup, lookup_unique
from shelfwise.operators.ranking import top_per_group


def get_latest_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_by``."""
    return top_per_group(df, key, 1, *(F.desc(column) for column in order_by)).drop(
        "place"
    )


def with_merge_outcomes(
    merged: DataFrame, existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Add an ``outcome`` column showing whether the merge ``updated``, ``inserted`` or ``kept`` each row."""
    updated_keys = lookup_unique(
        existing.select(key).distinct(), incoming.select(key), key, "left_semi"
    )
    outcomes = incoming.select(key).join(
        updated_keys.withColumn("outcome", F.lit("updated")), key, "left"
    )
    labelled = lookup(
        merged, outcomes.fillna("inserted", ["outcome"]), key, "left", like=existing
    )
    return labelled.fillna("kept", ["outcome"]).select(*merged.columns, "outcome")


def build_initial_versions(
    reviews: DataFrame, value_cols: Sequence[Column | str]
) -> DataFrame:
    """Build versioned rows with ``review_id``, ``value_cols`` and a null ``stamp`` that any change supersedes."""
    null_stamp = F.lit(None).cast("struct<changed_at: timestamp, change_id: bigint>")
    return reviews.select(
        "review_id",
        *value_cols,
        null_stamp.alias("stamp"),
        F.lit(False).alias("deleted"),
    )


def get_latest_versions(
    changes: DataFrame, value_cols: Sequence[Column | str]
) -> DataFrame:
    """Return each review's latest change as a versioned row.

    Deletes are kept as tombstones so that late-arriving older changes are ignored.
    """
    return get_latest_per_key(changes, "review_id", "changed_at", "change_id").select(
        "review_id",
        *value_cols,
        F.struct("changed_at", "change_id").alias("stamp"),
        (F.col("op") == "delete").alias("deleted"),
    )


def compute_transitions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``before`` (null for inserts) and ``after`` images for incoming versions newer than the existing ones."""
    row = F.struct(*incoming.columns)
    return (
        incoming.select("review_id", row.alias("after"))
        .join(existing.select("review_id", row.alias("before")), "review_id", "left")
        .filter(
            F.col("before.stamp").isNull()
            | (F.col("after.stamp") > F.col("before.stamp"))
        )
        .select("before", "after")
    )


def to_signed_deltas(transitions: DataFrame) -> DataFrame:
    """Convert :func:`compute_transitions` output to retractions (``sign`` -1) and additions (``sign`` 1)."""
    retractions = transitions.select("before.*", F.lit(-1).alias("sign"))
    return get_active_records(
        retractions.union(transitions.select("after.*", F.lit(1)))
    )


def get_active_records(versions: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the versioning columns."""
    return versions.filter(~F.col("deleted")).drop("stamp", "deleted")
