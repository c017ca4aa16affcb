"""Catalog queries: coverage, categories, sales ranks and the product link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import books, catalog, graph
from shelfwise.operators.prepare import distinct_catalog_asins
from shelfwise.sources.tables import products, reviews


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which books are excluded from the price analysis and why, and which have conflicting listings."""
    return catalog.coverage(reviews(spark, data_dir), products(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate book and review counts, mean price and mean rating at every level of the category tree."""
    return catalog.category_rollup(reviews(spark, data_dir), products(spark, data_dir))


def sales_rank_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling books in each store section, with their ratings."""
    return catalog.top_books_by_sales_rank(
        reviews(spark, data_dir), products(spark, data_dir)
    )


def related_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog's nested links into an edge table, flagging dangling and one-way links."""
    return catalog.related_links(products(spark, data_dir))


def book_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's PageRank in the also-bought graph, using 20 iterations."""
    listings = products(spark, data_dir)
    return graph.pagerank(
        distinct_catalog_asins(listings), catalog.links(listings, "also_bought")
    )


def bought_together_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series and bundles as the connected components of the bought-together graph."""
    listings = products(spark, data_dir)
    return graph.label_book_components(
        distinct_catalog_asins(listings), catalog.links(listings, "bought_together")
    )


def hops_to_top_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from each book to the most reviewed book in the also-bought graph."""
    listings = products(spark, data_dir)
    top_book = (
        books.review_stats(reviews(spark, data_dir))
        .orderBy(F.desc("reviews"), "asin")
        .limit(1)
    )
    return graph.shortest_paths_to(
        top_book,
        distinct_catalog_asins(listings),
        catalog.links(listings, "also_bought"),
    )


def spread_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's genre, filling in missing ones by label propagation over the also-bought graph."""
    listings = products(spark, data_dir)
    return graph.propagate_genres(
        books.listed_genres(listings), catalog.links(listings, "also_bought")
    )
