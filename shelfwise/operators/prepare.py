"""Cleaning and join steps that prepare reviews and listings for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.catalog import is_valid_price
from shelfwise.functions.text import review_length
from shelfwise.operators.joins import lookup, lookup_unique, many_to_many_join
from shelfwise.operators.ranking import with_exclusive_prefix_sum
from shelfwise.storage import materialize


def select_review_texts(reviews: DataFrame) -> DataFrame:
    """Select the columns needed for text analysis."""
    return reviews.select("review_id", "asin", "review_text")


def fill_null_text(df: DataFrame) -> DataFrame:
    """Replace nulls with the empty string in every string column, including asin."""
    return df.fillna("")


def filter_reviews_with_text(reviews: DataFrame) -> DataFrame:
    """Keep reviews with non-null text, including empty strings."""
    return reviews.filter(F.col("review_text").isNotNull())


def filter_complete_listings(products: DataFrame) -> DataFrame:
    """Keep listings with a non-null asin and price. Other columns may be null."""
    return products.filter(F.col("asin").isNotNull() & F.col("price").isNotNull())


def clean_prices(products: DataFrame) -> DataFrame:
    """Return each listing's asin and 32-bit float price, keeping prices that are finite and positive after the cast."""
    float_prices = filter_complete_listings(products).select(
        "asin", F.col("price").try_cast("float").alias("price")
    )
    return float_prices.filter(is_valid_price(F.col("price")))


def distinct_catalog_asins(products: DataFrame) -> DataFrame:
    """Return the distinct non-null asins in the catalog."""
    return products.select("asin").filter(F.col("asin").isNotNull()).distinct()


def filter_catalog_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Keep reviews with text whose book is in the catalog. Duplicate listings do not duplicate reviews."""
    texts = select_review_texts(filter_reviews_with_text(reviews))
    return select_review_texts(
        lookup(
            texts, distinct_catalog_asins(products), "asin", "left_semi", like=reviews
        )
    )


def join_reviews_with_listings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Join each review with text to every priced listing of its book, and add the review length."""
    listings = filter_complete_listings(products).select("asin", "title", "price")
    return filter_reviews_with_text(
        many_to_many_join(select_review_texts(reviews), listings, "asin")
    ).select(
        "review_id",
        "asin",
        "title",
        "price",
        "review_text",
        review_length().alias("review_length"),
    )


def concat_reviews(
    reviews: DataFrame, products: DataFrame, chunk_size: int = 1000
) -> DataFrame:
    """Concatenate each listed book's texts with spaces in review_id order, up to ``chunk_size`` reviews per row.

    Chunks are assigned from the keys alone, and no task holds more than one chunk of a book's text.
    """
    texts = filter_reviews_with_text(reviews)
    keys = lookup(
        texts.select("asin", "review_id"),
        distinct_catalog_asins(products),
        "asin",
        "left_semi",
        like=reviews,
    )
    chunk_assignments = with_exclusive_prefix_sum(
        materialize(keys), ["review_id"], ["asin"]
    ).select(
        "review_id",
        "asin",
        (F.floor(F.col("before") / chunk_size) + 1).cast("int").alias("piece"),
    )
    sorted_reviews = F.sort_array(F.collect_list(F.struct("review_id", "review_text")))
    return (
        lookup_unique(
            texts.select("review_id", "review_text"), chunk_assignments, "review_id"
        )
        .groupBy("asin", "piece")
        .agg(
            F.count("*").alias("reviews"),
            F.array_join(sorted_reviews["review_text"], " ").alias("text"),
        )
    )
