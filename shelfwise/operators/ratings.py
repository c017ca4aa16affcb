"""Rating, vote and activity metrics per book and per reviewer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.reviews import (
    STAR_RATINGS,
    rating,
    utc_date,
    utc_epoch_day,
    parse_votes,
)
from shelfwise.functions.text import review_length
from shelfwise.operators.books import filter_with_asin
from shelfwise.operators.joins import lookup, repeated_lookup
from shelfwise.operators.ranking import top_per_group
from shelfwise.storage import checkpoint, materialize, materialize_with_metric


def rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return rating statistics for every listed book, including books with no reviews."""
    titles = (
        filter_with_asin(products).groupBy("asin").agg(F.min("title").alias("title"))
    )
    review_stats = reviews.groupBy("asin").agg(
        F.count("*").alias("reviews"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        _star_counts().alias("star_counts"),
        F.avg(rating()).alias("mean_rating"),
        F.max("unix_review_time").alias("last_time"),
    )
    return titles.join(review_stats, "asin", "left").select(
        "asin",
        "title",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.coalesce("reviewers", F.lit(0)).alias("reviewers"),
        F.coalesce(
            "star_counts", F.array_repeat(F.lit(0).cast("bigint"), len(STAR_RATINGS))
        ).alias("star_counts"),
        "mean_rating",
        utc_date("last_time").alias("last_review_date"),
    )


def most_helpful(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Return each book's top ``k`` reviews by helpful votes, breaking ties by fewest unhelpful votes."""
    helpful_votes, total_votes = parse_votes()
    with_votes = filter_with_asin(reviews).withColumns(
        {"helpful_votes": helpful_votes, "total_votes": total_votes}
    )
    top_reviews = top_per_group(
        with_votes.filter(F.col("helpful_votes") >= 1),
        "asin",
        k,
        F.desc("helpful_votes"),
        "total_votes",
        "review_id",
    )
    return top_reviews.select(
        "asin", "place", "review_id", "helpful_votes", "total_votes", "summary"
    )


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Compute each reviewer's activity, mean review length, helpfulness and ``disagreement`` with others' ratings."""
    helpful_votes, total_votes = parse_votes()
    pair_stats = materialize(
        reviews.groupBy("reviewer_id", "asin").agg(
            F.count("*").alias("reviews"),
            F.count("review_text").alias("texts"),
            F.sum(review_length()).alias("total_length"),
            F.sum(helpful_votes).alias("helpful_votes"),
            F.sum(total_votes).alias("total_votes"),
            F.count(rating()).alias("ratings"),
            F.sum(rating()).alias("stars"),
            _star_counts().alias("star_counts"),
        )
    )
    book_totals = (
        filter_with_asin(pair_stats)
        .groupBy("asin")
        .agg(F.sum("ratings").alias("book_ratings"), F.sum("stars").alias("book_stars"))
    )
    leave_one_out_mean = F.try_divide(
        F.col("book_stars") - F.col("stars"), F.col("book_ratings") - F.col("ratings")
    )
    abs_deviation = sum(
        F.col("star_counts")[i] * F.abs(stars - F.col("by_others"))
        for i, stars in enumerate(STAR_RATINGS)
    )
    num_compared = F.when(F.col("by_others").isNotNull(), F.col("ratings"))
    return (
        lookup(
            pair_stats.filter(F.col("reviewer_id").isNotNull()),
            book_totals,
            "asin",
            "left",
        )
        .withColumn("by_others", leave_one_out_mean)
        .groupBy("reviewer_id")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.count("asin").alias("books"),
            _ratio_of_sums("total_length", "texts").alias("avg_length"),
            _ratio_of_sums("helpful_votes", "total_votes").alias("helpful_share"),
            _ratio_of_sums("stars", "ratings").alias("mean_rating"),
            _ratio_of_sums(abs_deviation, num_compared).alias("disagreement"),
        )
    )


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute rated review counts and mean ratings per book and month, plus three-month rolling and cumulative metrics."""
    monthly = (
        reviews.select(
            "asin",
            F.trunc(utc_date(), "month").alias("month_start"),
            rating().alias("rating"),
        )
        .dropna()
        .groupBy("asin", "month_start")
        .agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
    )
    # There is one row per book and month, so window size is bounded by the date range.
    cumulative_window = Window.partitionBy("asin").orderBy("month")
    rolling_window = cumulative_window.rangeBetween(-2, 0)
    return monthly.withColumn(
        "month", F.year("month_start") * 12 + F.month("month_start")
    ).select(
        "asin",
        "month_start",
        "reviews",
        (F.col("stars") / F.col("reviews")).alias("mean_rating"),
        (
            F.sum("stars").over(rolling_window) / F.sum("reviews").over(rolling_window)
        ).alias("rating_3_months"),
        F.sum("reviews").over(cumulative_window).alias("reviews_to_date"),
        (
            F.sum("stars").over(cumulative_window)
            / F.sum("reviews").over(cumulative_window)
        ).alias("rating_to_date"),
    )


def find_review_bursts(
    reviews: DataFrame, days: int = 7, min_reviews: int = 3
) -> DataFrame:
    """Find each book's ``days``-day window with the most reviews (earliest on a tie) and its ``share`` of the total."""
    dated_reviews = reviews.select(
        "asin", utc_epoch_day().cast("bigint").alias("day"), "reviewer_id"
    ).dropna(subset=["asin", "day"])

    # There is one row per book and day, so window size is bounded by the date range.
    burst_window = Window.partitionBy("asin").orderBy("day").rangeBetween(0, days - 1)
    bursts = (
        dated_reviews.groupBy("asin", "day")
        .count()
        .withColumn("in_span", F.sum("count").over(burst_window))
        .groupBy("asin")
        .agg(
            F.max_by("day", F.struct("in_span", -F.col("day"))).alias("start_day"),
            F.max("in_span").alias("reviews"),
            (F.max("in_span") / F.sum("count")).alias("share"),
        )
        .filter(F.col("reviews") >= min_reviews)
    )
    return (
        lookup(dated_reviews, bursts, "asin")
        .filter((F.col("day") - F.col("start_day")).between(0, days - 1))
        .groupBy(*bursts.columns)
        .agg(F.count_distinct("reviewer_id").alias("reviewers"))
        .withColumn("start_date", F.date_from_unix_date(F.col("start_day").cast("int")))
        .select("asin", "start_date", "reviews", "reviewers", "share")
    )


def debiased_ratings(
    reviews: DataFrame, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Compute book ratings corrected for reviewer bias, shrunk towards the global mean for books with few reviews.

    Each rating is modelled as global mean + book bias + reviewer bias. The biases are fitted by alternating
    least squares, books first, and regularized as if each had ``shrinkage`` additional reviews at the mean.
    """
    ratings = reviews.select("asin", "reviewer_id", rating().alias("rating")).dropna()
    pair_stats, mean = materialize_with_metric(
        ratings.groupBy("asin", "reviewer_id").agg(
            F.count("*").alias("reviews"), F.sum("rating").alias("stars")
        ),
        _ratio_of_sums("stars", "reviews"),
    )
    global_mean = F.lit(mean).cast("double")
    residual_sum = F.sum(
        F.col("stars") - F.col("reviews") * (global_mean + F.col("offset"))
    )
    bias = (residual_sum / (F.sum("reviews") + shrinkage)).alias("offset")

    with_reviewer_bias = pair_stats.withColumn("offset", F.lit(0.0))
    books, reviewers = (
        with_reviewer_bias.groupBy(key).agg(bias) for key in ("asin", "reviewer_id")
    )
    with (
        repeated_lookup(pair_stats, "asin", books, iterations) as join_book_bias,
        repeated_lookup(
            pair_stats, "reviewer_id", reviewers, iterations
        ) as join_reviewer_bias,
    ):
        for _ in range(iterations - 1):
            with_book_bias = join_book_bias(
                with_reviewer_bias.groupBy("asin").agg(bias)
            )
            with_reviewer_bias = join_reviewer_bias(
                checkpoint(with_book_bias.groupBy("reviewer_id").agg(bias))
            )
        return materialize(
            with_reviewer_bias.groupBy("asin").agg(
                F.sum("reviews").alias("reviews"),
                _ratio_of_sums("stars", "reviews").alias("mean_rating"),
                (global_mean + bias).alias("adjusted_rating"),
            )
        )


def _star_counts() -> Column:
    return F.array(*(F.count_if(F.col("overall") == stars) for stars in STAR_RATINGS))


def _ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the aggregate ``sum(numerator) / sum(denominator)``, or null if the divisor is zero or null."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))
