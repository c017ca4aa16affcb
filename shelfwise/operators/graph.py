"""Graph algorithms on the links between books.

``books`` has one row per ``asin``, and ``links`` one row per directed edge from ``asin`` to ``other_asin``. Every
iteration is materialized to truncate lineage, so a lost executor costs at most one iteration.
For high-degree nodes, incoming values are pre-aggregated before the shuffle and outgoing edges are salted in the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfwise.operators.joins import lookup, repeated_lookup
from shelfwise.storage import (
    checkpoint,
    materialize,
    materialize_with_metric,
    scratch_dir,
)


def pagerank(
    books: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank ``score`` and ``in_links`` for all books and link targets. Dangling mass is spread uniformly."""
    links = materialize(links)
    degrees = (
        books.select("asin", F.lit(0).alias("leaves"), F.lit(0).alias("arrives"))
        .union(links.select("asin", F.lit(1), F.lit(0)))
        .union(links.select("other_asin", F.lit(0), F.lit(1)))
        .groupBy("asin")
        .agg(F.sum("leaves").alias("out_links"), F.sum("arrives").alias("in_links"))
    )
    is_dangling = F.col("out_links") == 0
    nodes, (n, num_dangling) = materialize_with_metric(
        degrees, F.array(F.count("*"), F.count_if(is_dangling))
    )
    n = max(n, 1)

    dangling_mass_expr = F.coalesce(
        F.sum(F.when(is_dangling, F.col("score"))), F.lit(0.0)
    )
    zero_contribs = nodes.select("asin", "out_links", F.lit(0.0).alias("received"))
    scores = nodes.select("asin", "out_links", F.lit(1 / n).alias("score"))
    dangling_mass = num_dangling / n
    with repeated_lookup(links, "asin", scores, iterations) as join_links:
        for _ in range(iterations):
            contribs = join_links(scores).select(
                "other_asin", F.lit(0), F.col("score") / F.col("out_links")
            )
            score = (1 - damping + damping * dangling_mass) / n + damping * F.sum(
                "received"
            )
            updated = (
                zero_contribs.union(contribs)
                .groupBy("asin")
                .agg(F.sum("out_links"), score)
            )
            scores, dangling_mass = materialize_with_metric(
                updated.toDF("asin", "out_links", "score"),
                dangling_mass_expr,
                checkpoint,
            )
    return scores.join(nodes, "asin").select("asin", "score", "in_links")


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``first``, the root (minimum node) of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star around its root. Each iteration halves the length
    of a chain, and the number of edges never grows.
    """
    ordered = links.select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    )
    edges = materialize(ordered.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "first")


def label_book_components(books: DataFrame, links: DataFrame) -> DataFrame:
    """Label all books and link targets with the minimum asin and the size of their connected component."""
    components = connected_components(links).toDF("asin", "group_asin")
    nodes = books.select("asin").union(links.select("other_asin")).distinct()
    members = nodes.join(components, "asin", "left").withColumn(
        "group_asin", F.coalesce("group_asin", "asin")
    )
    sizes = components.groupBy("group_asin").agg((F.count("*") + 1).alias("group_size"))
    return (
        lookup(members, sizes, "group_asin", "left")
        .fillna(1)
        .select("asin", "group_asin", "group_size")
    )


def shortest_paths_to(
    targets: DataFrame, books: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each book's distance in ``hops`` to the nearest of ``targets``, and the ``next_asin`` on that path."""
    paths = _breadth_first_search(
        targets.select("asin", F.lit(None).cast("string").alias("next_asin")),
        links.select("asin", F.col("other_asin").alias("via")),
        books,
        lambda candidates: candidates.groupBy("asin").agg(
            F.min("via").alias("next_asin")
        ),
    )
    return books.join(paths, "asin", "left").select(
        "asin", F.col("depth").alias("hops"), "next_asin"
    )


def propagate_genres(book_genres: DataFrame, links: DataFrame) -> DataFrame:
    """Fill missing genres by label propagation, taking the most frequent genre among neighbours in each round.

    Links are treated as undirected. A genre never changes once set, and ties are broken by byte order.
    """
    undirected_edges = links.union(links.select("other_asin", "asin")).toDF(
        "asin", "via"
    )
    unlabelled = book_genres.filter(F.col("genre").isNull()).select("asin")

    def select_most_frequent_genre(candidates: DataFrame) -> DataFrame:
        genre_counts = candidates.groupBy("asin", "genre").count()
        return genre_counts.groupBy("asin").agg(
            F.min_by("genre", F.struct(-F.col("count"), "genre")).alias("genre")
        )

    labelled = _breadth_first_search(
        book_genres.filter(F.col("genre").isNotNull()),
        lookup(undirected_edges, unlabelled, "asin", "left_semi").distinct(),
        book_genres,
        select_most_frequent_genre,
    )
    return book_genres.select("asin").join(
        labelled.withColumnRenamed("depth", "found_in_round"), "asin", "left"
    )


def _breadth_first_search(
    seeds: DataFrame,
    edges: DataFrame,
    nodes: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return all nodes reachable from ``seeds``, with their ``depth``. Edges are traversed from ``via`` to ``asin``.

    ``reduce_fn`` reduces the frontier's outgoing edges, joined with the frontier's columns, to one row
    per reached asin with the columns of ``seeds``. Each level writes only its newly visited nodes.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    visited_dir = scratch_dir(spark, "reached")
    reader = spark.read.schema(seeds.withColumn("depth", F.lit(0)).schema)

    def write_frontier(df: DataFrame, depth: int) -> int:
        observation = Observation()
        df.select(*seeds.columns).observe(
            observation, F.count("*").alias("nodes")
        ).write.parquet(f"{visited_dir}/depth={depth}")
        return observation.get["nodes"]

    depth, frontier_size = 0, write_frontier(seeds, 0)
    with repeated_lookup(edges, "via", nodes) as join_edges:
        while frontier_size:
            visited = reader.parquet(visited_dir)
            candidates = reduce_fn(
                join_edges(
                    visited.filter(F.col("depth") == depth).withColumnRenamed(
                        "asin", "via"
                    )
                )
            )
            depth += 1
            frontier_size = write_frontier(
                candidates.join(visited.select("asin"), "asin", "left_anti"), depth
            )
    return reader.parquet(visited_dir)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
