"""Conversion funnel and review referral attribution from the site's activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import visits
from shelfwise.sources import tables


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits at each funnel stage: search, book page view and review."""
    return visits.compute_daily_funnel(tables.site_log(spark, data_dir))


def trace_review_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each review to the referrers of its author's earlier views of the book, including signed-out views."""
    return visits.attribute_referrals(
        tables.site_log(spark, data_dir), tables.reviews(spark, data_dir)
    )
