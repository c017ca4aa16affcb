"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import chosen_path, jaccard, queries, tiles
from shelfwise.llm.chosen_path import ChosenPath
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.llm import made_up


def brute_force_links(texts: dict) -> list[tuple]:
    sets = {}
    for doc_id, text in sorted(texts.items()):
        if words := (text or "").encode().lower().split():
            sets[doc_id] = {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            }
    postings = brute_force.group_by_key(
        (shingle, doc_id) for doc_id, shingles in sets.items() for shingle in shingles
    )
    overlaps = Counter(
        pair for doc_ids in postings.values() for pair in combinations(doc_ids, 2)
    )
    scored_pairs = (
        (a, b, overlap / (len(sets[a]) + len(sets[b]) - overlap))
        for (a, b), overlap in overlaps.items()
    )
    return [edge for edge in scored_pairs if edge[2] >= 0.8]


def brute_force_classes(texts: dict) -> list[tuple]:
    edges = brute_force_links(texts)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while unmerged_pairs := [
        (a, b) for a, b, _ in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_pairs:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(node for edge in edges for node in edge[:2])
    return [(doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts]


def edited(rng, words, num_edits):
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.random()}" if position in positions else word
        for position, word in enumerate(words)
    ]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    chain_words, threshold_words, long_words = (
        made_up.generate_words(rng, size) for size in (400, 104, 40_000)
    )
    texts = [
        *(chain_words[start : start + 200] for start in range(0, 200, 20)),
        *(threshold_words[:size] for size in (104, 84, 83)),
        long_words,
        edited(rng, long_words, 300),
        ["so"] * 7,
        ["SO"] * 90,
        ["two", "words"],
        ["Two\n", "words"],
        ["two", "words", "more"],
    ]
    texts = [*map(" ".join, texts), *made_up.EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-50, 2**40), len(texts)), texts))


def test_clustering_handles_transitive_matches_duplicates_and_edge_cases(
    spark, odd_texts
):
    texts = odd_texts | dict(enumerate(odd_texts.values()))
    rows = [*texts.items(), (0, texts[0]), (None, texts[0])]
    assert_same_rows(
        jaccard.cluster_documents(made_up.documents(spark, rows)),
        brute_force_classes(texts),
    )


def test_jaccard_join_matches_brute_force(spark, sample_dir):
    texts = {
        document["doc_id"]: document["text"]
        for document in brute_force.table(sample_dir, "documents")
    }
    assert_same_rows(
        queries.jaccard_join(spark, sample_dir), brute_force_classes(texts)
    )


def test_similar_pairs_have_no_duplicates(spark, odd_texts):
    documents = made_up.documents(spark, odd_texts.items())
    assert_same_rows(
        jaccard.find_similar_pairs(documents, ChosenPath(bucket_limit=8)),
        brute_force_links(odd_texts),
    )


@pytest.mark.usefixtures("as_if_large")
def test_splits_oversized_buckets_and_repeats_until_target_recall(spark, monkeypatch):
    rng = random.Random(2)
    base = made_up.generate_words(rng, 200)
    passage = made_up.generate_words(rng, 40)
    overlapping_docs = [passage + made_up.generate_words(rng, 100) for _ in range(100)]
    texts = [
        *(edited(rng, base, rng.randint(1, 4)) for _ in range(100)),
        *overlapping_docs,
    ]
    texts = dict(
        enumerate(
            map(
                " ".join,
                texts + [edited(rng, words, 2) for words in overlapping_docs[:30]],
            )
        )
    )

    leaf_results = []
    original_leaves = ChosenPath._leaves
    monkeypatch.setattr(chosen_path, "_PLANNED_DEPTH", 1)
    monkeypatch.setattr(
        ChosenPath,
        "_leaves",
        lambda *args: leaf_results.append(leaves := original_leaves(*args)) or leaves,
    )
    clusters_df = jaccard.cluster_documents(
        made_up.documents(spark, texts.items()), ChosenPath(bucket_limit=16)
    )
    assert_same_rows(clusters_df, brute_force_classes(texts))
    assert len(leaf_results) > 1 and len(leaf_results[0]) > 1


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected = [
        (1, "same text"),
        (3, None),
        (4, None),
        (5, ""),
        (None, "same text"),
        (None, "other"),
    ]
    documents = made_up.documents(spark, [(2, "Same  text"), *expected, expected[0]])
    deduplicated_df = jaccard.deduplicate_documents(documents)
    assert deduplicated_df.columns == documents.columns
    assert_same_rows(deduplicated_df, collect_rows(made_up.documents(spark, expected)))


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}])
def test_clustering_handles_empty_or_blank_input(spark, texts):
    assert_same_rows(
        jaccard.cluster_documents(made_up.documents(spark, texts.items())),
        brute_force_classes(texts),
    )


def test_tile_count_is_linear_in_settled_blocks(spark):
    layout = {
        "group": F.lit(0),
        "settled": F.col("set_id") > 4,
        "loose_blocks": F.lit(1),
        "settled_blocks": F.lit(50),
    }
    sizes = tiles.build_tiles(
        spark.range(1000).toDF("set_id").withColumns(layout), "group"
    ).select(F.size("members"))
    assert sizes.count() == 51 and max(collect_rows(sizes))[0] < 50


def test_first_bucket_collision_rate_matches_similarity():
    words = made_up.generate_words(random.Random(3), 104)
    batch = pa.record_batch(
        {
            "set_id": [1, 2],
            "digest": [b"", b""],
            "text": [" ".join(words), " ".join(words[:84])],
        }
    )
    buckets_a, buckets_b = ChosenPath()._sketch(batch, runs=4000, seed=0)[2].to_pylist()
    assert len(set(buckets_a) - set(buckets_b)) / 4000 == pytest.approx(
        ChosenPath().miss_rate(1), abs=0.03
    )


def test_duplicate_ids_keep_the_row_used_for_clustering(spark):
    other, selected = sorted(
        ["one text", "another text"],
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    rows = [(1, None), (1, other), (1, selected), (2, other), (3, None), (3, None)]
    deduplicated_df = jaccard.deduplicate_documents(made_up.documents(spark, rows))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, selected), (2, other), (3, None)]
    )


def test_plan_size_does_not_grow_with_split_depth(spark, plans_run):
    rng = random.Random(4)
    base = made_up.generate_words(rng, 200)
    texts = {
        doc_id: " ".join(edited(rng, base, rng.randint(1, 12))) for doc_id in range(100)
    }
    clusters_df = jaccard.cluster_documents(
        made_up.documents(spark, texts.items()), ChosenPath(bucket_limit=16)
    )
    assert_same_rows(clusters_df, brute_force_classes(texts))
    assert sum("agree(" in plan for plan in plans_run()) >= 3
    assert max(plan.count("FileScan") for plan in plans_run()) <= 4
