"""Approximate aggregations using mergeable sketches, for when exact results would shuffle too much data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.functions.reviews import rating, utc_year
from shelfwise.operators import books, tfidf
from shelfwise.operators.joins import lookup

# HyperLogLog with 2**13 registers: at most 8 kB per sketch, and a standard error near 1%.
LOG2_REGISTERS = 13
PERCENTILES = (10, 25, 50, 75, 90, 99)


def reviewer_sketches(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct reviewers per category and year."""
    dated_reviews = reviews.select(
        "asin", utc_year().alias("year"), "reviewer_id"
    ).dropna()
    categorized_reviews = lookup(dated_reviews, books.categories(products), "asin")
    return categorized_reviews.groupBy("category", "year").agg(
        _build_hll_sketch("reviewer_id").alias("sketch")
    )


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``reviewers`` per category and ``period``: each year, plus ``all`` for their union."""
    period = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("category", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers"))
    )


def document_frequency(reviews: DataFrame) -> DataFrame:
    """Estimate each term's document frequency and IDF. Shuffles sketches instead of (term, book) pairs."""
    return (
        books.filter_with_asin(reviews)
        .select(
            "asin",
            F.explode(F.array_distinct(text.extract_case_sensitive_terms())).alias(
                "word"
            ),
        )
        .groupBy(F.lower("word").alias("term"))
        .agg(F.hll_sketch_estimate(_build_hll_sketch("asin")).alias("estimate"))
        .withColumn("n_docs", tfidf.count_documents(reviews).scalar())
        .select("term", "n_docs", F.least("estimate", "n_docs").alias("docs_with_term"))
        .withColumn("idf", tfidf.idf(F.col("n_docs"), F.col("docs_with_term")))
    )


def estimate_length_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate review length percentiles per star rating, with a relative rank error of at most ``1 / accuracy``."""
    lengths = reviews.select(
        rating().alias("overall"), text.review_length().alias("length")
    )
    estimates = F.percentile_approx(
        "length", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        lengths.filter(F.col("overall").isNotNull())
        .groupBy("overall")
        .agg(F.count("length").alias("reviews"), estimates.alias("estimates"))
        .select(
            "overall",
            "reviews",
            F.posexplode("estimates").alias("index", "review_length"),
        )
        .select(
            "overall",
            F.lit(list(percentiles))[F.col("index")].alias("percentile"),
            "reviews",
            "review_length",
        )
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(column), LOG2_REGISTERS)
