"""Tests for the inverted multi-index against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import neighbours, queries
from shelfwise.llm.neighbours import MultiIndex, Quantiser
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.llm import made_up


def create_vectors_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return made_up.with_conflicting_columns(spark.createDataFrame(table))


def brute_force_knn(vectors: dict, query_ids, k):
    rows = []
    for query_id in query_ids:
        scored = sorted(
            (-math.sumprod(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
        )
        top_k = [entry for entry in scored if entry[1] != query_id][:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_nearest_neighbours_ranks_by_exact_score_and_meets_target_recall(
    spark, sample_dir
):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in brute_force.table(sample_dir, "embeddings")
    }
    actual = sorted(collect_rows(queries.nearest_neighbours(spark, sample_dir)))
    expected = brute_force_knn(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = [
        math.sumprod(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, 1e-12)


def test_clustered_vectors_meet_target_recall_with_small_search_budget(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 8))[rng.integers(12, size=3000)] + rng.normal(
        0, 0.1, (3000, 8)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    index = MultiIndex.build(vectors_df, sample_size=1000)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    budget = index.budget_for(query_df, 10, sample_size=50)
    assert budget < 900
    assert (
        recall(
            collect_rows(index.search(query_df, 10, budget)),
            brute_force_knn(vectors, range(0, 3000, 20), 10),
        )
        >= 0.9
    )


def test_small_input_is_probed_and_reranked_across_all_partitions(spark):
    vectors_df = create_vectors_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(2000, 4)).tolist())
    )
    index = MultiIndex.build(vectors_df)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(
            set(
                collect_rows(
                    index._probes(vectors_df, 20).select(F.spark_partition_id())
                )
            )
        )
        == num_partitions
    )
    assert index.entries.select("shard").distinct().count() == num_partitions


@pytest.mark.usefixtures("as_if_large")
def test_shards_duplicate_vectors_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TASK_QUERIES", 8)
    points = np.random.default_rng(1).normal(size=(600, 5))
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    index = MultiIndex.build(vectors_df, shard_entries=50)
    assert (
        max(collect_rows(index.entries.groupBy("shard").count().select("count")))[0]
        < 80
    )
    assert_same_rows(
        index.search(vectors_df.filter("vec_id < 30"), 7, budget=600),
        brute_force_knn(vectors, range(30), 7),
    )


@pytest.mark.parametrize(
    "sound", [{}, {1: [2.0]}, {-1: [1.0, 2.0], 2: [-3.0, 0.0], 3: [0.5, 0.5]}]
)
def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, sound
):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        *[[1.0, 2.0, 3.0]] * bool(sound),
    ]
    vectors_df = create_vectors_df(
        spark,
        [*sound.items(), *sound.items(), *enumerate(invalid, 10), (None, [1.0, 1.0])],
    )
    assert_same_rows(
        MultiIndex.build(vectors_df).search(vectors_df, 20),
        brute_force_knn(sound, sound, 20),
    )


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    quantiser = Quantiser(
        rng.normal(size=(5, 2)), rng.normal(size=(4, 3)), np.full(20, 2)
    )
    query = rng.normal(size=5)
    dot_products = np.add.outer(
        quantiser.first @ query[:2], quantiser.second @ query[2:]
    ).ravel()
    assert list(quantiser.traverse(query)) == list(
        zip(np.argsort(-dot_products), range(0, 40, 2))
    )
