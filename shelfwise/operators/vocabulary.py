"""Corpus-wide term statistics for reviews: sentiment, bigrams, trends and stop words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.functions.reviews import utc_year
from shelfwise.operators.joins import lookup
from shelfwise.operators.portions import repartition_reviews
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.tfidf import tokenize
from shelfwise.storage import materialize, materialize_with_metric


def compute_sentiment_lift(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute each term's ``positive`` (4 or 5 stars) and ``negative`` (1 or 2) review counts, and its ``lift``.

    Lift is the ratio of the two add-one smoothed proportions; a value above 1 indicates positive sentiment.
    """
    labeled_reviews = reviews.filter(F.col("overall").isin(1, 2, 4, 5)).withColumn(
        "glowing", F.col("overall") >= 4
    )
    count_exprs = [
        F.count_if("glowing").alias("positive"),
        F.count_if(~F.col("glowing")).alias("negative"),
    ]
    totals = (
        labeled_reviews.filter(text.has_terms()).agg(F.struct(*count_exprs)).scalar()
    )

    def compute_smoothed_rate(sentiment: str) -> Column:
        return (F.col(sentiment) + 1) / (totals[sentiment] + 2)

    return (
        _explode_distinct_terms(labeled_reviews, "glowing")
        .groupBy("term")
        .agg(*count_exprs)
        .filter(F.col("positive") + F.col("negative") >= min_reviews)
        .withColumn(
            "lift",
            compute_smoothed_rate("positive") / compute_smoothed_rate("negative"),
        )
    )


def compute_bigram_lift(reviews: DataFrame, min_occurrences: int = 5) -> DataFrame:
    """Compute each bigram's ``lift``: its observed count over the count expected if its terms were independent."""
    words = F.col("words")
    bigrams = F.arrays_zip(
        F.slice(words, 1, F.size(words) - 1).alias("first_term"),
        F.slice(words, 2, F.size(words)).alias("second_term"),
    )
    occurrences = (
        repartition_reviews(reviews.filter(text.has_terms()))
        .select("review_id", text.extract_case_sensitive_terms().alias("words"))
        .select("review_id", F.inline(bigrams))
        .groupBy(
            "review_id",
            F.lower("first_term").alias("first_term"),
            F.lower("second_term").alias("second_term"),
        )
        .count()
        .groupBy("first_term", "second_term")
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("reviews"))
    )
    counts, total = materialize_with_metric(occurrences, F.sum("occurrences"))

    frequent_bigrams = counts.filter(F.col("occurrences") >= min_occurrences)
    for term_col, marginal_col in (("first_term", "starts"), ("second_term", "ends")):
        marginals = counts.groupBy(term_col).agg(
            F.sum("occurrences").alias(marginal_col)
        )
        frequent_bigrams = lookup(frequent_bigrams, marginals, term_col, like=counts)
    lift = (
        F.col("occurrences")
        * F.lit(total).cast("double")
        / (F.col("starts").cast("double") * F.col("ends"))
    )
    return frequent_bigrams.select(*counts.columns, lift.alias("lift"))


def find_trending_terms(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return each year's top ``k`` terms by year-over-year growth in review count, with add-one smoothing."""
    dated_reviews = reviews.withColumn("review_year", utc_year()).filter(
        F.col("review_year").isNotNull()
    )
    yearly_counts = materialize(
        _explode_distinct_terms(dated_reviews, "review_year")
        .groupBy("review_year", "term")
        .agg(F.count("*").alias("reviews"))
    )
    comparable_years = yearly_counts.select(
        (F.col("review_year") + 1).alias("review_year")
    ).distinct()

    # A term has one row per year, so the window partition size is bounded by the number of years.
    prior_year_window = (
        Window.partitionBy("term").orderBy("review_year").rangeBetween(-1, -1)
    )
    growth = yearly_counts.withColumn(
        "reviews_before", F.coalesce(F.sum("reviews").over(prior_year_window), F.lit(0))
    ).withColumn("growth", (F.col("reviews") + 1) / (F.col("reviews_before") + 1))
    comparable_growth = lookup(growth, comparable_years, "review_year", "left_semi")
    top_terms = top_per_group(
        comparable_growth, "review_year", k, F.desc("growth"), "term"
    )
    return top_terms.select(
        "review_year", "place", "term", "reviews", "reviews_before", "growth"
    )


def find_frequent_terms(
    reviews: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return the terms that make up at least ``1 / support_denominator`` of all occurrences, with ``total_terms``.

    Counts are exact. The text is read once, and each task shuffles one row per distinct term.
    """
    counts = tokenize(reviews).groupBy("term").agg(F.count("*").alias("occurrences"))
    with_total = counts.withColumn(
        "total_terms", counts.agg(F.sum("occurrences")).scalar()
    )
    return with_total.filter(
        F.col("occurrences") * support_denominator >= F.col("total_terms")
    )


def _explode_distinct_terms(reviews: DataFrame, keep_col: str) -> DataFrame:
    """Return one row per review and distinct term. Terms are deduplicated within each row to avoid a shuffle."""
    return reviews.select(
        keep_col, F.explode(F.array_distinct(text.terms())).alias("term")
    )
