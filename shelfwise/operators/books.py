"""Book-level aggregations of reviews and listings.

Both sides are aggregated before they are joined. A bestseller's reviews are partially aggregated
map-side, so no text is shuffled and the joins have no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import catalog
from shelfwise.functions.reviews import rating
from shelfwise.functions.text import null_safe_review_length, review_length
from shelfwise.operators import prepare
from shelfwise.operators.joins import lookup


def filter_with_asin(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``asin``."""
    return df.filter(F.col("asin").isNotNull())


def review_stats(reviews: DataFrame) -> DataFrame:
    """Compute ``reviews``, ``avg_length`` and ``mean_rating`` per book. Null text counts as length 1."""
    return (
        filter_with_asin(reviews)
        .groupBy("asin")
        .agg(
            F.count("*").alias("reviews"),
            F.avg(null_safe_review_length()).alias("avg_length"),
            F.avg(rating()).alias("mean_rating"),
        )
    )


def average_lengths(reviews: DataFrame) -> DataFrame:
    """Compute ``reviews`` and ``avg_length`` per ASIN over all reviews, treating a null ASIN as an empty string."""
    filled = prepare.fill_null_text(reviews.select("asin", "review_text"))
    return filled.groupBy("asin").agg(
        F.count("*").alias("reviews"), F.avg(review_length()).alias("avg_length")
    )


def lowest_prices(products: DataFrame) -> DataFrame:
    """Return the lowest valid ``price`` of each book that has one."""
    valid_listings = filter_with_asin(products).filter(
        catalog.is_valid_price(F.col("price"))
    )
    return valid_listings.groupBy("asin").agg(F.min("price").alias("price"))


def categories(products: DataFrame) -> DataFrame:
    """Return the distinct (``asin``, ``category``) pairs across all listings."""
    paths = filter_with_asin(products).select(
        "asin", F.explode(catalog.valid_category_paths()).alias("path")
    )
    return paths.select(
        "asin", catalog.format_category_path("path").alias("category")
    ).distinct()


def listed_genres(products: DataFrame) -> DataFrame:
    """Return each listed book's ``genre``: the first in byte order if its listings differ, or null if it has none."""
    return (
        filter_with_asin(products)
        .groupBy("asin")
        .agg(F.min(catalog.genre()).alias("genre"))
    )


def priced_books(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return one observation per priced and reviewed book, with its lowest price and :func:`review_stats`."""
    return lowest_prices(products).join(review_stats(reviews), "asin")


def listing_observations(avg_lengths: DataFrame, products: DataFrame) -> DataFrame:
    """Join each listing with a valid price to the output of :func:`average_lengths`, keeping duplicate listings."""
    return lookup(
        prepare.clean_prices(products), avg_lengths.select("asin", "avg_length"), "asin"
    )


def text_review_observations(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return one observation per book and distinct finite price (including zero), using only reviews with text.

    ``first_review_time`` is the earliest timestamp among those reviews.
    """
    prices = (
        products.filter(catalog.is_finite(F.col("price")))
        .select("asin", "price")
        .distinct()
    )
    avg_lengths = (
        filter_with_asin(prepare.filter_reviews_with_text(reviews))
        .groupBy("asin")
        .agg(
            F.avg(review_length()).alias("avg_length"),
            F.min("unix_review_time").alias("first_review_time"),
        )
    )
    return lookup(prices, avg_lengths, "asin")
