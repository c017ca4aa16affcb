"""Correlation between book ``price`` and average review length (``avg_length``), overall and by segment."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import catalog, stats, text
from shelfwise.functions.reviews import rating, utc_year
from shelfwise.operators import books, prepare, ranking
from shelfwise.operators.joins import lookup
from shelfwise.operators.quality import recency_sort_key, review_dedup_key
from shelfwise.storage import materialize, materialize_with_metric


def correlate(
    observations: DataFrame, x: str = "price", y: str = "avg_length"
) -> DataFrame:
    """Return one row with the observation count ``n`` and the Pearson correlation ``r``."""
    return observations.agg(*_count_and_correlation(x, y))


def moments(
    observations: DataFrame, x: str = "price", y: str = "avg_length"
) -> DataFrame:
    """Return one row with ``n``, the five sums, ``r`` and the cross-check ``r_from_sums``, computed in one pass."""
    totals = observations.agg(*stats.moments(x, y), stats.pearson(x, y).alias("r"))
    return totals.select(
        "n", *stats.SUM_COLUMNS, "r", stats.pearson_from_moments().alias("r_from_sums")
    )


def cohort_moments(observations: DataFrame) -> DataFrame:
    """Compute mergeable moments per ``cohort``: the year of a book's first review, or ``undated``."""
    cohort = F.coalesce(utc_year("first_review_time").cast("string"), F.lit("undated"))
    return observations.groupBy(cohort.alias("cohort")).agg(
        *stats.moments("price", "avg_length")
    )


def cohort_correlations(stored_moments: DataFrame) -> DataFrame:
    """Compute the correlation per cohort and overall (``all``), using only the output of :func:`cohort_moments`."""
    overall = stored_moments.agg(F.lit("all").alias("cohort"), *stats.merge_moments())
    return stored_moments.unionByName(overall).select(
        "cohort", "n", *stats.SUM_COLUMNS, stats.pearson_from_moments().alias("r")
    )


def with_and_without_duplicates(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the correlation over ``all`` reviews and over each reviewer's ``latest`` review of a book."""
    deduplicated = (
        books.filter_with_asin(reviews)
        .withColumn("length", text.null_safe_review_length())
        .groupBy(*review_dedup_key())
        .agg(
            F.count("*").alias("versions"),
            F.sum("length").alias("total_length"),
            F.max_by("length", recency_sort_key()).alias("latest_length"),
        )
    )
    book_stats = deduplicated.groupBy("asin").agg(
        F.sum("versions").alias("all_reviews"),
        (F.sum("total_length") / F.sum("versions")).alias("all_length"),
        F.count("*").alias("latest_reviews"),
        F.avg("latest_length").alias("latest_length"),
    )
    return _aggregate_variants(
        books.lowest_prices(products).join(book_stats, "asin"),
        [
            [
                F.lit(variant).alias("variant"),
                F.count("*").alias("n"),
                F.coalesce(F.sum(f"{variant}_reviews"), F.lit(0)).alias("reviews"),
                stats.pearson("price", f"{variant}_length").alias("r"),
            ]
            for variant in ("all", "latest")
        ],
    )


def by_length_rule(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the correlation for each of four definitions of review length, using only reviews with text."""
    length_rules = {
        "spaces": text.review_length(),
        "words": text.word_count(),
        "terms": text.term_count(),
        "characters": F.char_length("review_text"),
    }
    mean_lengths = (F.avg(length).alias(rule) for rule, length in length_rules.items())
    book_stats = (
        prepare.filter_reviews_with_text(reviews).groupBy("asin").agg(*mean_lengths)
    )
    return _aggregate_variants(
        books.lowest_prices(products).join(book_stats, "asin"),
        [
            [
                F.lit(rule).alias("length_rule"),
                F.count("*").alias("n"),
                F.avg(rule).alias("mean_length"),
                stats.pearson("price", rule).alias("r"),
            ]
            for rule in length_rules
        ],
    )


def by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the correlation, mean price and mean review length for each category."""
    n, r = _count_and_correlation("price", "avg_length")
    return (
        books.categories(products)
        .join(books.priced_books(reviews, products), "asin")
        .groupBy("category")
        .agg(
            n,
            F.avg("price").alias("mean_price"),
            F.avg("avg_length").alias("mean_length"),
            r,
        )
    )


def at_year_end(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the cumulative correlation as of the end of each year that has reviews."""
    yearly_totals = materialize(
        reviews.groupBy("asin", utc_year().alias("year"))
        .agg(
            F.count("*").alias("reviews"),
            F.sum(text.null_safe_review_length()).alias("total_length"),
        )
        .filter(F.col("year").isNotNull())
    )
    years = yearly_totals.select(F.col("year").alias("review_year")).distinct()

    # Each book has at most one row per year, so the number of years bounds the window partitions and the years array.
    book_window = Window.partitionBy("asin").orderBy("year")
    running_averages = yearly_totals.join(books.lowest_prices(products), "asin").select(
        "price",
        "year",
        F.lead("year").over(book_window).alias("next_year"),
        (
            F.sum("total_length").over(book_window) / F.sum("reviews").over(book_window)
        ).alias("avg_length"),
    )
    effective_years = F.filter(
        "years",
        lambda year: (year >= F.col("year"))
        & F.coalesce(year < F.col("next_year"), F.lit(True)),
    )
    correlations = (
        running_averages.withColumn(
            "years", years.agg(F.collect_list("review_year")).scalar()
        )
        .withColumn("review_year", F.explode(effective_years))
        .groupBy("review_year")
        .agg(*_count_and_correlation("price", "avg_length"))
    )
    return years.join(correlations, "review_year", "left").fillna(0, ["n"])


def spearman(
    observations: DataFrame, x: str = "price", y: str = "avg_length"
) -> DataFrame:
    """Return one row with the observation count ``n`` and the Spearman rank correlation ``r``."""
    ranked = ranking.with_average_ranks(
        materialize(observations.select(x, y).dropna()), [x, y]
    )
    return correlate(ranked, f"{x}_rank", f"{y}_rank")


def metric_matrix(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute pairwise correlations of five book metrics, each over the books where both are non-null."""
    review_metrics = reviews.groupBy("asin").agg(
        F.avg(text.review_length()).alias("length"),
        F.avg(rating()).alias("rating"),
        F.count("*").alias("reviews"),
    )
    listing_metrics = products.groupBy("asin").agg(
        catalog.lowest_price().alias("price"), F.min(catalog.best_rank()).alias("rank")
    )
    pairs = combinations(("length", "price", "rank", "rating", "reviews"), 2)
    return _aggregate_variants(
        review_metrics.join(listing_metrics, "asin"),
        [
            [
                F.lit(a).alias("metric_a"),
                F.lit(b).alias("metric_b"),
                *_count_and_correlation(a, b),
            ]
            for a, b in pairs
        ],
    )


def length_by_price_decile(observations: DataFrame) -> DataFrame:
    """Compute price range, mean length and exact median length per price decile. Equal prices share a decile."""
    observations, n = materialize_with_metric(
        observations.select("price", "avg_length"), F.count("*")
    )
    positions = ranking.value_positions(observations, "price")
    decile = 1 + F.floor(10 * F.col("before") / max(n, 1))
    binned = materialize(
        lookup(
            observations,
            positions.select("price", decile.cast("int").alias("decile")),
            "price",
        )
    )
    summary = binned.groupBy("decile").agg(
        F.count("*").alias("books"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("avg_length").alias("mean_length"),
    )
    medians = ranking.exact_medians(binned, "decile", "avg_length")
    return summary.join(medians.withColumnRenamed("median", "median_length"), "decile")


def _count_and_correlation(x: str, y: str) -> list[Column]:
    return [
        F.count_if(F.isnotnull(x) & F.isnotnull(y)).alias("n"),
        stats.pearson(x, y).alias("r"),
    ]


def _aggregate_variants(
    observations: DataFrame, variants: list[list[Column]]
) -> DataFrame:
    """Return one row per list of aggregates, computed in one pass. Rows are returned even for empty input."""
    rows = F.array(*(F.struct(*aggregates) for aggregates in variants))
    return observations.agg(rows.alias("rows")).select(F.inline("rows"))
