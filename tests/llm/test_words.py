"""Tests for vectorised tokenization against a regex reference, n-gram hashing and array helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import arrays
from shelfwise.llm.words import ALPHANUMERIC, TokenizedBatch

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aB \n\x0b\0.é書\x1c", "abcdefgh", "x" * 17])).map(
        "".join
    ),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenize_and_join_matches_regex(texts):
    sliced = pa.array(["ignored", *texts], pa.string())[1:]
    for batch, pattern, normalize in (
        (TokenizedBatch(sliced), r"[^ \t-\r]+", str),
        (
            TokenizedBatch(sliced, ALPHANUMERIC, fold_case=True),
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            str.lower,
        ),
    ):
        expected = [
            " ".join(re.findall(pattern, normalize(text))).encode() for text in texts
        ]
        assert batch.joined(batch.firsts[:-1], batch.counts).to_pylist() == expected


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, size):
    batch = TokenizedBatch(pa.array(texts + texts, pa.string()))
    starts = batch.window_starts(size)
    ngrams = batch.joined(starts, np.full(len(starts), size)).to_pylist()
    hashes = batch.run_hashes(starts, size).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_slices_respect_size_budget_and_cover_all_items():
    assert list(arrays.cut(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_merges_overlapping_but_not_adjacent_spans():
    starts, ends = arrays.merge_spans(np.array([7, 0, 1, 5]), np.array([9, 5, 2, 8]))
    assert (starts.tolist(), ends.tolist()) == ([0, 5], [5, 9])
