"""Test the graph algorithms against pure Python reference implementations."""

import random
from collections import Counter
from itertools import count, pairwise

import pytest

from shelfwise.operators import graph
from shelfwise.plans import catalog
from shelfwise.storage import create_small_dataframe
from tests import brute_force
from tests.compare import assert_same_rows


def load_nodes_and_edges(data_dir, relation):
    products = [
        product
        for product in brute_force.table(data_dir, "products")
        if product["asin"] is not None
    ]
    edges = {
        (product["asin"], other_asin)
        for product in products
        for other_asin in (product["related"] or {}).get(relation) or []
        if other_asin not in (None, product["asin"])
    }
    return {product["asin"] for product in products}, edges


def create_graph_dataframes(spark, books, edges):
    edge_columns = {
        "asin": [edge[0] for edge in edges],
        "other_asin": [edge[1] for edge in edges],
    }
    nodes_df = create_small_dataframe(spark, {"asin": list(books)}, "asin string")
    return nodes_df, create_small_dataframe(
        spark, edge_columns, "asin string, other_asin string"
    )


def compute_expected_pagerank(books, edges, iterations):
    nodes = books | {target for _, target in edges}
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] / len(nodes) for node in nodes if not out_degree[node]),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, scores[node], in_degree[node]) for node in nodes]


def compute_expected_components(books, edges):
    component_by_node = {
        node: {node} for node in books | {target for _, target in edges}
    }
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def test_pagerank(spark, data_dir):
    assert_same_rows(
        catalog.book_pagerank(spark, data_dir),
        compute_expected_pagerank(*load_nodes_and_edges(data_dir, "also_bought"), 20),
    )


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_with_salted_hub_node(spark):
    books = {f"B{number}" for number in range(60)}
    edges = {("B0", book) for book in books - {"B0"}} | {
        (f"B{number}", "B0") for number in range(1, 40)
    }
    assert_same_rows(
        graph.pagerank(*create_graph_dataframes(spark, books, edges), iterations=3),
        compute_expected_pagerank(books, edges, 3),
    )


def test_bought_together_groups(spark, data_dir):
    expected = compute_expected_components(
        *load_nodes_and_edges(data_dir, "bought_together")
    )
    assert_same_rows(catalog.bought_together_groups(spark, data_dir), expected)


def test_each_long_path_forms_one_connected_component(spark):
    ascending = [f"A{number:03d}" for number in range(70)]
    shuffled = random.Random(1).sample([f"B{number:03d}" for number in range(150)], 150)
    books = {*ascending, *shuffled, "alone"}
    edges = {*pairwise(ascending), *pairwise(shuffled)}
    assert_same_rows(
        graph.label_book_components(*create_graph_dataframes(spark, books, edges)),
        compute_expected_components(books, edges),
    )


def test_hops_to_top_book(spark, data_dir):
    books, edges = load_nodes_and_edges(data_dir, "also_bought")
    review_counts = Counter(
        r["asin"]
        for r in brute_force.table(data_dir, "reviews")
        if r["asin"] is not None
    )
    visited = {
        asin: (0, None)
        for asin in sorted(
            review_counts, key=lambda asin: (-review_counts[asin], asin)
        )[:1]
    }
    for hops in count(1):
        frontier = brute_force.group_by_key(
            edge for edge in edges if edge[0] not in visited and edge[1] in visited
        )
        if not frontier:
            break
        visited.update(
            {asin: (hops, min(targets)) for asin, targets in frontier.items()}
        )
    expected = [(asin, *visited.get(asin, (None, None))) for asin in books]
    assert_same_rows(catalog.hops_to_top_book(spark, data_dir), expected)


def test_genre_propagation(spark, data_dir):
    books, edges = load_nodes_and_edges(data_dir, "also_bought")
    undirected_edges = {
        pair for edge in edges if edge[1] in books for pair in (edge, edge[::-1])
    }
    seed_genres = brute_force.get_genres_by_asin(
        brute_force.table(data_dir, "products")
    )
    labels = {
        asin: (genre, 0) for asin, genre in seed_genres.items() if genre is not None
    }
    for iteration in count(1):
        votes = brute_force.group_by_key(
            (a, labels[b][0])
            for a, b in undirected_edges
            if a not in labels and b in labels
        )
        if not votes:
            break
        labels.update(
            {
                asin: (max(sorted(genres), key=genres.count), iteration)
                for asin, genres in votes.items()
            }
        )
    assert_same_rows(
        catalog.spread_genres(spark, data_dir),
        [(asin, *labels.get(asin, (None, None))) for asin in books],
    )
