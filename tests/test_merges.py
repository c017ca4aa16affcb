"""Test batch and CDC upserts for correctness, idempotency and failure recovery."""

import math
from datetime import datetime, timezone

import pytest

from shelfwise.jobs import upkeep
from shelfwise.jobs.replicas import BookRatings, ReviewReplica, TermIndex
from shelfwise.plans import merges
from shelfwise.sources import tables
from shelfwise.sources.warehouse import Warehouse
from tests import brute_force, made_up
from tests.compare import assert_same_rows, collect_rows

EXISTING_REVIEWS = [
    {"review_id": 1, "asin": "A", "overall": 5, "review_text": "good book"},
    {"review_id": 2, "asin": "B", "overall": 1, "review_text": "bad book"},
]


def make_change_record(change_id, review_id, op, day, **values):
    changed_at = datetime(2021, 1, day, tzinfo=timezone.utc)
    return {
        "change_id": change_id,
        "review_id": review_id,
        "op": op,
        "changed_at": changed_at,
        **values,
    }


def create_replica(replica_cls, spark, warehouse_dir):
    replica = replica_cls(spark, str(warehouse_dir))
    replica.initialize(made_up.create_table_df(spark, "reviews", EXISTING_REVIEWS))
    return replica


def compute_expected_upsert(target_rows, source_rows, key):
    latest_by_key = {row[key]: row for row in source_rows}
    existing_keys = {row[key] for row in target_rows}
    unchanged = [(row, "kept") for row in target_rows if row[key] not in latest_by_key]
    upserted = [
        (row, "updated" if value in existing_keys else "inserted")
        for value, row in latest_by_key.items()
    ]
    return [
        (row, outcome) for row, outcome in unchanged + upserted if row[key] is not None
    ]


@pytest.mark.usefixtures("either_join")
def test_merge_review_delivery(spark, data_dir):
    merged = compute_expected_upsert(
        brute_force.table(data_dir, "reviews"),
        brute_force.read_delivered_reviews(data_dir),
        "review_id",
    )
    expected = [(*row.values(), outcome) for row, outcome in merged]
    assert_same_rows(merges.merge_review_delivery(spark, data_dir), expected)


@pytest.mark.usefixtures("either_join")
def test_upsert_catalog(spark, data_dir):
    merged = compute_expected_upsert(
        brute_force.table(data_dir, "products"),
        brute_force.read_delivered_products(data_dir),
        "asin",
    )
    expected = [
        (*list(row.values())[:7], (row["related"] or {}).get("also_bought"), outcome)
        for row, outcome in merged
    ]
    assert_same_rows(merges.upsert_catalog(spark, data_dir), expected)


@pytest.mark.parametrize(
    "table, rejects, merge, read_delivery",
    [
        (
            "reviews",
            "review_rejects",
            upkeep.merge_review_delivery,
            tables.review_records,
        ),
        (
            "products",
            "product_rejects",
            upkeep.merge_catalog_delivery,
            tables.product_lines,
        ),
    ],
)
def test_delivery_merge_is_idempotent(
    spark, made_up_dir, tmp_path, table, rejects, merge, read_delivery
):
    with Warehouse(spark, str(tmp_path)).commit() as warehouse:
        warehouse.replace(table, getattr(tables, table)(spark, made_up_dir))
    merge(warehouse, read_delivery(spark, made_up_dir))
    after_first_merge = {
        name: collect_rows(warehouse.read(name)) for name in (table, rejects)
    }
    merge(warehouse, read_delivery(spark, made_up_dir))
    for name, rows in after_first_merge.items():
        assert rows
        assert_same_rows(warehouse.read(name), rows)


def test_every_review_is_either_valid_or_invalid(spark, made_up_dir, tmp_path):
    reviews_df = tables.reviews(spark, made_up_dir)
    warehouse = upkeep.validate_reviews(
        reviews_df, tables.products(spark, made_up_dir), str(tmp_path)
    )
    combined_df = warehouse.read("sound_reviews").union(
        warehouse.read("faulty_reviews").drop("faults")
    )
    assert_same_rows(combined_df, collect_rows(reviews_df))


def test_late_arriving_changes_do_not_override_newer_updates_or_deletes(
    spark, tmp_path
):
    replica = create_replica(ReviewReplica, spark, tmp_path)
    newer = [
        make_change_record(1, 1, "delete", 9),
        make_change_record(2, 2, "update", 9, review_text="newer"),
    ]
    late = [
        make_change_record(3, 1, "update", 2, review_text="late"),
        make_change_record(4, 2, "delete", 2),
        make_change_record(5, 3, "update", 2),
    ]
    for batch in (newer, late):
        replica.merge(made_up.create_table_df(spark, "review_changes", batch))
        replica.warehouse.compact("versions")
    assert_same_rows(
        replica.reviews().select("review_id", "review_text"), [(2, "newer"), (3, None)]
    )


def test_replayed_asin_change_does_not_double_count_review(spark, tmp_path):
    index = create_replica(TermIndex, spark, tmp_path)
    for _ in range(2):
        index.merge(
            made_up.create_table_df(
                spark,
                "review_changes",
                [make_change_record(1, 2, "update", 1, asin="A", review_text="Book")],
            )
        )
    assert_same_rows(
        index.refresh_scores().select("asin", "term", "occurrences"),
        [("A", "good", 1), ("A", "book", 2)],
    )


@pytest.mark.parametrize("with_lengths", [True, False])
def test_idf_counts_only_books_with_remaining_terms(spark, tmp_path, with_lengths):
    # Synthetic reviews. The second is duplicated, and book C's only review is then deleted.
    texts = [
        ("A", "a b c d e f book"),
        ("B", "book"),
        ("C", "gone"),
        ("D", None),
        ("E", "?!"),
        (None, "book"),
    ]
    reviews = [
        {"review_id": n, "asin": asin, "review_text": text}
        for n, (asin, text) in enumerate(texts)
    ]
    index = TermIndex(spark, str(tmp_path))
    index.initialize(made_up.create_table_df(spark, "reviews", [*reviews, reviews[1]]))
    if not with_lengths:
        with index.warehouse.commit() as warehouse:
            warehouse.replace(
                "term_counts", warehouse.read("term_counts").drop("doc_length")
            )
    index.merge(
        made_up.create_table_df(
            spark, "review_changes", [make_change_record(1, 2, "delete", 1)] * 2
        )
    )
    expected = [("A", term, 1, 1, math.log(2) / 7) for term in "abcdef"]
    assert_same_rows(
        index.refresh_scores(),
        [*expected, ("A", "book", 1, 2, 0.0), ("B", "book", 2, 2, 0.0)],
    )


def test_empty_index_has_no_scores(spark, tmp_path):
    index = TermIndex(spark, str(tmp_path))
    index.initialize(made_up.create_table_df(spark, "reviews", []))
    assert collect_rows(index.refresh_scores()) == []


def test_interrupted_merge_leaves_tables_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    ratings = create_replica(BookRatings, spark, tmp_path)
    batch_df = made_up.create_table_df(
        spark, "review_changes", [make_change_record(1, 2, "delete", 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BookRatings, "_update_totals", raise_interrupted)
        ratings.merge(batch_df)

    reopened = BookRatings(spark, str(tmp_path))
    assert_same_rows(reopened.read(), [("A", 1, 5.0, 2.0), ("B", 1, 1.0, 2.0)])
    reopened.merge(batch_df)
    assert_same_rows(reopened.read(), [("A", 1, 5.0, 2.0)])
