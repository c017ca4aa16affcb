"""Reports on the catalog: coverage, the category tree, sales ranks and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import catalog
from shelfwise.functions.reviews import rating
from shelfwise.operators import books
from shelfwise.operators.joins import lookup
from shelfwise.operators.prepare import distinct_catalog_asins
from shelfwise.operators.ranking import top_per_group
from shelfwise.sources.schemas import RELATIONS


def coverage(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Label every book in either table with the first price-analysis check it fails, or ``usable``."""
    listing_stats = (
        books.filter_with_asin(products)
        .groupBy("asin")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("price").alias("distinct_prices"),
            catalog.lowest_price().alias("price"),
        )
    )
    status = (
        F.when(F.col("listings") == 0, "unlisted")
        .when(F.col("reviews") == 0, "unreviewed")
        .when(F.col("price").isNull(), "unpriced")
        .when(F.col("distinct_prices") > 1, "conflicting")
        .otherwise("usable")
    )
    count_cols = ["listings", "distinct_prices", "reviews"]
    all_books = listing_stats.join(books.review_stats(reviews), "asin", "full").fillna(
        0, count_cols
    )
    return all_books.select("asin", *count_cols, status.alias("status"))


def category_rollup(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute book count, review count, mean price and mean rating at every node of the category tree."""
    nodes = (
        books.filter_with_asin(products)
        .select("asin", F.explode(catalog.valid_category_paths()).alias("path"))
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("path"))))
        .select(
            "asin",
            catalog.format_category_path(F.slice("path", 1, F.col("depth"))).alias(
                "category"
            ),
            "depth",
        )
        .distinct()
    )
    review_totals = reviews.groupBy("asin").agg(
        F.count("*").alias("reviews"),
        F.count(rating()).alias("ratings"),
        F.sum(rating()).alias("stars"),
    )
    return (
        nodes.join(books.lowest_prices(products), "asin", "left")
        .join(review_totals, "asin", "left")
        .groupBy("category", "depth")
        .agg(
            F.count("*").alias("books"),
            F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
            F.avg("price").alias("mean_price"),
            F.try_divide(F.sum("stars"), F.sum("ratings")).alias("mean_rating"),
        )
    )


def top_books_by_sales_rank(
    reviews: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` books by sales rank in each store section, with review count and mean rating."""
    best_ranks = (
        products.select("asin", F.explode("sales_rank").alias("section", "rank"))
        .dropna()
        .groupBy("section", "asin")
        .agg(F.min("rank").alias("best_rank"))
    )
    return (
        top_per_group(best_ranks, "section", k, "best_rank", "asin")
        .join(books.review_stats(reviews), "asin", "left")
        .fillna(0, ["reviews"])
        .select("section", "place", "asin", "best_rank", "reviews", "mean_rating")
    )


def links(products: DataFrame, relation: str) -> DataFrame:
    """Return the distinct links from ``asin`` to ``other_asin`` for one relation, excluding self-links."""
    edges = products.select(
        "asin", F.explode(f"related.{relation}").alias("other_asin")
    )
    return edges.filter(F.col("asin") != F.col("other_asin")).distinct()


def related_links(products: DataFrame) -> DataFrame:
    """Return all relations' links, flagged ``listed`` if the target is in the catalog and ``mutual`` if reciprocal."""
    relation_map = F.create_map(
        *(
            part
            for name in RELATIONS
            for part in (F.lit(name), F.col(f"related.{name}"))
        )
    )
    edges = (
        products.select("asin", F.explode(relation_map).alias("relation", "entries"))
        .select(
            "asin", "relation", F.posexplode("entries").alias("index", "other_asin")
        )
        .filter(F.col("asin") != F.col("other_asin"))
    )
    targets = distinct_catalog_asins(products).select(
        F.col("asin").alias("other_asin"), F.lit(True).alias("listed")
    )

    # Each window partition has at most two rows: a link and its reverse.
    pair_window = Window.partitionBy(
        "relation", F.least("asin", "other_asin"), F.greatest("asin", "other_asin")
    )
    return (
        lookup(edges, targets, "other_asin", "left")
        .groupBy("asin", "relation", "other_asin")
        .agg(
            (F.min("index") + 1).alias("first_position"),
            (F.count("listed") > 0).alias("listed"),
        )
        .withColumn("mutual", F.count("*").over(pair_window) == 2)
    )
