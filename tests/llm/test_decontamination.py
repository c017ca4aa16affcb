"""Tests for exact benchmark n-gram matching and removal of contaminated spans or documents."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import decontamination, queries, queries_sql
from shelfwise.llm.words import TokenizedBatch
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm import made_up

BENCHMARK_ITEMS = [
    (10, "One two three four"),
    (9, "three, four; five"),
    (9, "été"),
    (None, "no id"),
    (3, None),
    (4, "?!"),
]
LONG_TEXT = "word " * 300_000

# (doc_id, text, decontaminated text, word count, matched word count, matched benchmark item IDs)
CASES = [
    (1, "書 ONE two-three\nfour five! rest", "書 ! rest", 7, 5, ["10", "9"]),
    (2, "one two", "one two", 2, 0, []),
    (3, "three four", "three four", 2, 0, []),
    (4, "ÉTÉ été \U0001f4da été", "ÉTÉ  \U0001f4da ", 4, 2, ["9"]),
    (4, "ÉTÉ été \U0001f4da été", "ÉTÉ  \U0001f4da ", 4, 2, ["9"]),
    (None, "has No ID.", "has .", 3, 2, []),
    (5, None, None, 0, 0, []),
    (6, "", "", 0, 0, []),
    (7, f"{LONG_TEXT}two three four.", f"{LONG_TEXT}.", 300_003, 3, ["10"]),
]


def benchmark(spark, items):
    return made_up.documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("set_bytes", [1 << 20, 16], ids=["one set", "several sets"])
def test_decontamination_handles_edge_cases(spark, set_bytes):
    documents = made_up.documents(spark, [case[:2] for case in CASES])
    args = documents, benchmark(spark, BENCHMARK_ITEMS), 3, set_bytes
    overlaps_df = decontamination.find_overlaps(*args).drop("spans")
    assert_same_rows(overlaps_df, [(case[0], *case[3:]) for case in CASES])
    spans_removed_df = made_up.documents(spark, [(case[0], case[2]) for case in CASES])
    assert_same_rows(
        decontamination.remove_spans(*args), collect_rows(spans_removed_df)
    )
    uncontaminated_df = made_up.documents(
        spark, [case[:2] for case in CASES if not case[4]]
    )
    assert_same_rows(
        decontamination.drop_contaminated_documents(*args),
        collect_rows(uncontaminated_df),
    )


def test_find_overlaps_handles_empty_tables(spark):
    assert decontamination.find_overlaps(
        made_up.documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    overlaps_df = decontamination.find_overlaps(
        made_up.documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert_same_rows(overlaps_df, [(1, 2, 0, [], [])])


def test_ngram_set_size_is_bounded_for_duplicate_and_long_items(spark, monkeypatch):
    sizes = []
    original_init = decontamination.NgramSet.__init__

    def spy_init(self, item_ids, texts, n):
        sizes.append(sum(len(text.encode()) for text in texts.to_pylist()))
        original_init(self, item_ids, texts, n)

    monkeypatch.setattr(decontamination.NgramSet, "__init__", spy_init)
    words = [f"w{i:03d}" for i in range(500)]
    items = benchmark(
        spark, [(1, " ".join(words)), *[(2, "said again and again")] * 150]
    )
    excerpts = [
        (start, " ".join(words[start : start + 3])) for start in range(len(words))
    ]
    documents = made_up.documents(spark, [*excerpts, (-1, "again and again")])
    overlaps_df = decontamination.find_overlaps(
        documents, items, 3, set_bytes=1000
    ).select("doc_id", "n_hit", "items")
    trigram_matches = [(start, 3, ["1"]) for start in range(498)]
    assert_same_rows(
        overlaps_df, [*trigram_matches, (498, 0, []), (499, 0, []), (-1, 3, ["2"])]
    )
    assert max(sizes) <= 1300


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedBatch,
        "run_hashes",
        lambda self, starts, size: np.zeros(len(starts), np.uint64),
    )
    matches = decontamination.NgramSet(["1"], pa.array(["a b"]), 2).scan(
        pa.array(["b a", "c a b"])
    )
    assert matches.field("items").to_pylist() == [[], ["1"]]


def test_benchmark_overlap_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_dir),
        queries_sql.BENCHMARK_OVERLAP,
        sample_dir,
    )
