"""Term analyses shuffle texts and vocabularies, never one row per document-term pair, and return exact results."""

import json
import math
import os
import random
from collections import Counter
from contextlib import contextmanager

import pytest

from shelfwise.jobs.replicas import TermIndex
from shelfwise.operators import joins, portions, ranking
from shelfwise.session import session_settings
from shelfwise.sources import tables
from shelfwise.storage import materialize
from tests import made_up
from tests.compare import assert_same_rows, collect_rows
from tests.test_sql_agreement import QUERIES, compare

NUM_BOOKS = 200
# The corpus has about 58,000 book-term pairs.
SMALL_ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write synthetic reviews, each with common words, a word shared by two books, and a unique word."""
    rng = random.Random(6)
    words = [f"w{number}" for number in range(300)]
    reviews = [
        {
            "review_id": n,
            "asin": f"B{book}",
            "review_text": " ".join(
                [*rng.choices(words, k=100), f"Series{book // 2}", f"own{n}"]
            ),
        }
        for n, book in enumerate([*range(NUM_BOOKS)] * 8 + [0] * 200)
    ]
    products = [
        {
            "asin": f"B{book}",
            "related": {
                "also_bought": [
                    f"B{other}" for other in (0, *rng.sample(range(NUM_BOOKS), 4))
                ]
            },
        }
        for book in range(NUM_BOOKS)
    ]
    changes = made_up.generate_tables()["review_changes"]
    output_dir = tmp_path_factory.mktemp("corpus")
    return made_up.write_tables(
        output_dir, reviews=reviews, products=products, review_changes=changes
    )


@pytest.fixture(scope="module")
def many_books_dir(tmp_path_factory):
    """Write synthetic reviews for too many books to broadcast one row each. The first book is too large for one task."""
    rng = random.Random(7)
    words = [f"w{number}" for number in range(100)]
    books = [rng.randbytes(12).hex() for _ in range(1000)]
    reviews = [
        {"asin": book, "review_text": " ".join(rng.choices(words, k=50))}
        for book in books + books[:1] * 200
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("many_books"), reviews=reviews)


@pytest.fixture(autouse=True)
def large_for_its_limits(spark, monkeypatch):
    """Lower the size thresholds so the vocabulary cannot be broadcast and the first book does not fit in one task."""
    monkeypatch.setattr(portions, "PORTION_BYTES", 80_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        yield


@contextmanager
def rows_per_stage(spark, event_log, group, metric):
    """Yield a function that sums a row-count metric per stage, over the tasks finished since its last call."""

    def read_row_counts():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        counts_by_stage = Counter()
        for task in (
            json.loads(line) for line in log if "SparkListenerTaskEnd" in line[:40]
        ):
            if "Task Metrics" in task:
                counts_by_stage[task["Stage ID"]] += task["Task Metrics"][group][metric]
        return list(counts_by_stage.values())

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    with open(event_log.name, errors="replace") as log:
        log.seek(0, os.SEEK_END)
        yield read_row_counts


@pytest.fixture
def shuffles(spark, event_log):
    """Yield a function that returns the number of shuffle records written by each stage of the test."""
    with rows_per_stage(
        spark, event_log, "Shuffle Write Metrics", "Shuffle Records Written"
    ) as read_row_counts:
        yield read_row_counts


@pytest.fixture
def scans(spark, event_log):
    """Yield a function that returns the number of rows read from files by each stage of the test."""
    with rows_per_stage(
        spark, event_log, "Input Metrics", "Records Read"
    ) as read_row_counts:
        yield read_row_counts


def test_review_keywords_shuffles_only_top_k_candidates(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "review_keywords")
    assert max(shuffles()) < SMALL_ROW_COUNT


@pytest.mark.usefixtures("as_if_large")
def test_review_keywords_works_without_broadcast(spark, made_up_dir):
    compare(spark, made_up_dir, "review_keywords")


def test_review_keywords_shuffles_texts_once_and_materializes_only_vocabulary(
    spark, corpus_dir, plans_run
):
    compare(spark, corpus_dir, "review_keywords")
    plans = "".join(plans_run())
    assert plans.count("review_text:string") == 3
    assert plans.count("REPARTITION_BY_NUM") == 1
    assert plans.count("InsertIntoHadoopFsRelationCommand") == 1


@pytest.mark.parametrize("common_terms", [0, 2, 4])
def test_review_keywords_handles_duplicate_and_null_ids_and_texts(
    spark, tmp_path, monkeypatch, common_terms
):
    monkeypatch.setattr(joins, "_MOST_COMMON_KEYS", common_terms)
    # Synthetic reviews. Rows with the same id and length are aggregated, and a null id does not count as a document.
    texts = [
        (1, "a b"),
        (1, "A b"),
        (1, "a c c"),
        (2, "b"),
        (None, "d a"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    input_dir = made_up.write_tables(
        tmp_path, reviews=[{"review_id": n, "review_text": text} for n, text in texts]
    )
    rare_idf = math.log(2)
    common_idf = math.log(2 / 3)
    expected = [
        (1, 1, "c", rare_idf * 2 / 3),
        (1, 2, "b", 0.0),
        (1, 3, "a", common_idf / 3),
        (2, 1, "b", 0.0),
    ]
    expected += [(None, 1, "d", rare_idf / 2), (None, 2, "a", common_idf / 2)]
    assert_same_rows(QUERIES["review_keywords"](spark, input_dir), expected)


def test_term_counts_avoids_large_shuffles_and_partition_skew(
    spark, corpus_dir, shuffles
):
    compare(spark, corpus_dir, "term_counts")
    assert max(shuffles()) < SMALL_ROW_COUNT
    counts_df = QUERIES["term_counts"](spark, corpus_dir)
    rows_per_partition = Counter(
        collect_rows(counts_df.selectExpr("spark_partition_id()"))
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 5


def test_document_frequency_shuffles_only_rare_terms(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "document_frequency")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_pagerank_does_not_broadcast_scores_or_shuffle_edges_per_iteration(
    spark, corpus_dir, plans_run, shuffles
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        ranks = collect_rows(QUERIES["book_pagerank"](spark, corpus_dir))
    assert sum(score for _, score, _ in ranks) == pytest.approx(1)
    assert sum("BroadcastExchange" in plan for plan in plans_run()) <= 1
    assert shuffles().count(sum(in_degree for *_, in_degree in ranks)) <= 2


def test_topic_model_fit_does_not_shuffle_book_term_rows(spark, corpus_dir, shuffles):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        topic_rows = collect_rows(QUERIES["review_topics"](spark, corpus_dir))
    assert len(topic_rows) == 12 * NUM_BOOKS and sum(
        share for _, _, share, _ in topic_rows
    ) == pytest.approx(NUM_BOOKS)
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_word_pairs_are_counted_in_bounded_size_partitions(
    spark, corpus_dir, plans_run
):
    compare(spark, corpus_dir, "frequent_word_pairs")
    exchanges = [
        line
        for plan in plans_run()
        for line in plan.splitlines()
        if "hashpartitioning(review_id" in line
    ]
    assert len(exchanges) == 1 and ", 11)" in exchanges[0]


def test_incremental_tfidf_shuffles_term_counts_at_most_once(
    spark, corpus_dir, shuffles
):
    compare(spark, corpus_dir, "incremental_tfidf")
    # One shuffle merges the changed books' counts with their deltas.
    assert sum(row_count > SMALL_ROW_COUNT for row_count in shuffles()) <= 1


def test_refresh_scores_counts_books_without_extra_scan(
    spark, corpus_dir, tmp_path, scans
):
    index = TermIndex(spark, str(tmp_path))
    index.initialize(tables.reviews(spark, corpus_dir))
    scans()
    index.refresh_scores()
    # One scan consolidates the counts, then one each computes the vocabulary, common-term scores and rare-term scores.
    assert sum(row_count > SMALL_ROW_COUNT for row_count in scans()) <= 4


def test_linked_book_similarity_shuffles_whole_vectors(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "linked_book_similarity")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_linked_book_similarity_computes_weights_and_edges_once(
    spark, corpus_dir, plans_run, scans
):
    compare(spark, corpus_dir, "linked_book_similarity")
    # The counts are scanned for the vocabulary, the book count, common-term weights and rare-term weights.
    assert sum(row_count > SMALL_ROW_COUNT for row_count in scans()) <= 4
    assert (
        sum("products.parquet" in plan or "also_bought" in plan for plan in plans_run())
        == 1
    )


def test_linked_book_similarity_handles_missing_duplicate_and_disjoint_terms(
    spark, tmp_path
):
    # Synthetic reviews. Every book with terms contains "the", so C has a zero vector.
    texts = [
        ("A", "the moon mine"),
        ("B", "The moon moon"),
        ("C", "the"),
        ("D", "the alone"),
        (None, "the moon"),
    ]
    texts += [("A", None), ("E", ""), ("F", "?!")]
    reviews = [
        {"review_id": n, "asin": asin, "review_text": text}
        for n, (asin, text) in enumerate(texts)
    ]
    products = [
        {"asin": asin, "related": {"also_bought": [*"ABBCDEFG", None]}}
        for asin in ("A", "A", "B", "E", None)
    ]
    input_dir = made_up.write_tables(
        tmp_path, reviews=reviews + reviews[:1], products=[*products, {"asin": "C"}]
    )
    compare(spark, input_dir, "linked_book_similarity")


def test_non_broadcast_hot_keys_are_salted_without_scanning_input(
    spark, monkeypatch, scans
):
    monkeypatch.setattr(joins, "_MOST_COMMON_KEYS", 1)
    skewed_df = materialize(
        spark.range(30_000).selectExpr("id", "if(id < 29000, id DIV 15000, id) AS key")
    )
    lookup_df = materialize(skewed_df.groupBy("key").count())
    scans()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = joins.lookup_long_tail(skewed_df, lookup_df, "key", "count")
        assert max(scans()) < SMALL_ROW_COUNT
        key_partition_counts = Counter(
            collect_rows(joined_df.selectExpr("key", "spark_partition_id()"))
        )
    assert key_partition_counts.total() == 30_000
    assert (
        max(
            row_count
            for (key, _), row_count in key_partition_counts.items()
            if key == 1
        )
        < 10_000
    )


def test_similar_books_shuffles_only_rare_terms(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "similar_books")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_book_keywords_selects_top_k_before_shuffle(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "book_keywords")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_stream_document_frequency_keeps_terms_grouped_by_book(
    spark, corpus_dir, shuffles
):
    compare(spark, corpus_dir, "stream_document_frequency")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_tfidf_does_not_shuffle_term_counts(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "tfidf")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_top_tfidf_does_not_shuffle_term_counts(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "top_tfidf")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_idf_does_not_shuffle_term_counts(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "inverse_document_frequency")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_top_idf_does_not_shuffle_term_counts(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "top_idf")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_cluster_books_shuffles_whole_vectors(spark, corpus_dir, shuffles):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert (
            len(collect_rows(QUERIES["cluster_books"](spark, corpus_dir))) == NUM_BOOKS
        )
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_top_term_counts_does_not_shuffle_all_counts(spark, corpus_dir, shuffles):
    compare(spark, corpus_dir, "top_term_counts")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_similar_books_prunes_low_overlap_pairs_before_shuffle(
    spark, tmp_path, shuffles
):
    # Each book is a grid point and each term a line through it, so about 29,000 pairs share just one of five terms.
    reviews = [
        {
            "asin": f"B{x}-{y}",
            "review_text": " ".join(
                f"s{slope}n{(x + slope * y) % 23}" for slope in range(5)
            ),
        }
        for x in range(23)
        for y in range(23)
    ]
    duplicates = [
        {**review, "asin": f"{review['asin']} again"} for review in reviews[::23]
    ]
    input_dir = made_up.write_tables(tmp_path, reviews=reviews + duplicates)
    result = sorted(collect_rows(QUERIES["similar_books"](spark, input_dir)))
    assert result == sorted(
        (f"B{x}-0", f"B{x}-0 again", pytest.approx(1)) for x in range(23)
    )
    assert max(shuffles()) < SMALL_ROW_COUNT


@pytest.mark.parametrize("name", ["tfidf", "term_frequency"])
def test_document_length_lookup_does_not_shuffle_term_counts_with_many_books(
    spark, many_books_dir, shuffles, name
):
    compare(spark, many_books_dir, name)
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_book_keywords_selects_top_k_before_shuffle_with_many_books(
    spark, many_books_dir, shuffles
):
    # Use small Arrow batches so a book's rows span batch boundaries.
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        compare(spark, many_books_dir, "book_keywords")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_prefilter_top_k_keeps_top_rows_per_group_and_breaks_ties(spark):
    df = spark.range(600, numPartitions=1).selectExpr(
        "id % 2 AS book", "id DIV 200 AS score", "string(id) AS term"
    )
    top_k_df = ranking.prefilter_top_k(
        df, "book", 2, ranking.descending_score_key("score"), "term"
    )
    assert sorted(collect_rows(top_k_df)) == [
        (0, 2, "400"),
        (0, 2, "402"),
        (1, 2, "401"),
        (1, 2, "403"),
    ]


def test_top_tfidf_does_not_shuffle_term_counts_with_many_books(
    spark, many_books_dir, shuffles
):
    compare(spark, many_books_dir, "top_tfidf")
    assert max(shuffles()) < SMALL_ROW_COUNT


def test_cluster_books_does_not_reshuffle_vectors_per_restart(
    spark, corpus_dir, shuffles
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert (
            len(collect_rows(QUERIES["cluster_books"](spark, corpus_dir))) == NUM_BOOKS
        )
    # Allowed shuffles: book sizes, book count, vector assembly, vector repartitioning and distance aggregation.
    assert shuffles().count(NUM_BOOKS) <= 5
