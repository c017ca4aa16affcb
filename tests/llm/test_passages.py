"""Tests for substring deduplication against a brute-force sliding window search."""

import random
import re

import pytest

from shelfwise.llm import passages, queries, queries_sql
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm import made_up


def brute_force_passages(rows, window):
    tokenized = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]
    first_doc_ids, result = {}, []
    for doc_id, words in sorted(tokenized, key=lambda row: row[0] or 0):
        removed = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        cleaned_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result.append((doc_id, len(words), len(removed), sorted(removed), cleaned_text))
    return result


def check(spark, rows, window):
    actual = [
        (
            *fields,
            [
                position
                for span in spans
                for position in range(span["start"], span["end"])
            ],
            cleaned_text,
        )
        for *fields, spans, cleaned_text in collect_rows(
            passages.remove_duplicate_passages(made_up.documents(spark, rows), window)
        )
    ]
    assert_same_rows(actual, brute_force_passages(rows, window))


def test_handles_duplicates_window_boundaries_and_edge_cases(spark):
    rng = random.Random(1)
    passage = made_up.generate_words(rng, 70)
    long_words = made_up.generate_words(rng, 30_000)
    repeated = made_up.generate_words(rng, 60)
    texts = [
        passage,
        passage[:49],
        passage[:50],
        ["new", *passage[10:60], "end"],
        [word.upper() for word in passage],
        [*passage, "and", *passage],
        [*repeated, *repeated],
        long_words,
        [*long_words[:12_345], "edit", *long_words[12_346:]],
        ["la"] * 3000,
        ["la"] * 51,
        ["la", "li"] * 40,
        ["li", "la"] * 90,
        *[["x" * 500_000, *repeated[:55]]] * 2,
    ]
    rows = list(
        enumerate(
            [
                *(rng.choice(" \n\t").join(words) for words in texts),
                *made_up.EDGE_CASE_TEXTS,
            ],
            -3,
        )
    )
    same_id = [(40, " ".join(made_up.generate_words(rng, 80))) for _ in range(2)]
    check(
        spark,
        [
            *rows,
            rows[0],
            rows[3],
            *same_id,
            *((41, text) for _, text in same_id),
            (None, rows[0][1]),
        ],
        50,
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_overlapping_repeats_and_skewed_passages(spark):
    rng = random.Random(2)
    hot_passage = made_up.generate_words(rng, 15)
    texts = [
        rng.choices("abc", k=rng.randrange(40))
        + hot_passage * (n % 3 == 0)
        + rng.choices("abc", k=5)
        for n in range(400)
    ]
    check(spark, list(zip(rng.sample(range(2**40), 400), map(" ".join, texts))), 9)


def test_shards_long_duplicate_texts_by_byte_size(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 1 << 16)
    rng = random.Random(3)
    long_text, short_text = (
        " ".join(made_up.generate_words(rng, size)) for size in (4000, 50)
    )
    rows = list(enumerate([long_text] * 12 + [short_text] * 300))
    texts = made_up.documents(spark, rows).select("doc_id", "text")
    shards = {}
    for doc_id, shard in sorted(
        collect_rows(
            passages._assign_shards(texts.selectExpr("doc_id", "0 as source"), texts)
        )
    ):
        shards.setdefault(shard, []).append(len(rows[doc_id][1].encode()))
    assert sum(map(len, shards.values())) == len(rows)
    assert max(map(len, shards.values())) <= passages.SHARD_DOCUMENTS
    assert max(sum(sizes[:-1]) for sizes in shards.values()) <= passages.SHARD_BYTES
    check(spark, rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    check(spark, rows, 50)


def test_repeated_passages_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        queries_sql.REPEATED_PASSAGES,
        sample_dir,
    )
