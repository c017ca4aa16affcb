"""Detect and remove benchmark text in training documents using a broadcast hash set of benchmark n-grams.

Texts are normalised by lower-casing A to Z and tokenized into runs of ASCII letters, digits and non-ASCII
characters. Each benchmark item is split into n-grams of ``n`` words; a shorter item is a single n-gram. Every
window of every document is hashed and looked up, and each hit is verified word for word, so results are exact.

Documents are never shuffled and each row is processed independently, so duplicate rows and null ids are preserved.
Null and empty texts have no words and count as clean. Items without words match nothing. An item with a null id
still produces matches but is not listed, and rows that share an id count as one item. An empty benchmark matches
nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import arrays
from shelfwise.llm.batches import Columns, map_texts, make_text_udf
from shelfwise.llm.expressions import merge_spans, replace_spans, sanitize_text
from shelfwise.llm.words import ALPHANUMERIC, TokenizedBatch
from shelfwise.operators.ranking import with_exclusive_prefix_sum
from shelfwise.storage import materialize, materialize_with_metric

# Maximum bytes of benchmark text per hash set; the set uses about 30 times as much memory. Larger benchmarks are
# split into partitions of this size, within items if necessary, and the documents are scanned once per partition.
NGRAM_SET_TEXT_BYTES = 4 << 20

# An item chunk holds one n-gram per this many bytes of the set's limit, so it fills about a tenth of a set.
_CHUNK_SIZE_DIVISOR = 64

_SPAN_FIELDS = ["start", "end", "first_word", "end_word"]
_OVERLAP_SCHEMA = (
    "n_words bigint, items array<string>, "
    "spans array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    set_bytes: int = NGRAM_SET_TEXT_BYTES,
) -> DataFrame:
    """Return each document's ``n_words``, matched word count ``n_hit``, matched ``spans`` and benchmark ``items``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Spans hold both code point and word offsets, with
    exclusive ends. ``items`` is a sorted array of item ids cast to strings.
    """
    n_hit = F.aggregate(
        "found.spans",
        F.lit(0).cast("bigint"),
        lambda acc, s: acc + s.end_word - s.first_word,
    )
    return _scan_documents(
        documents.select("doc_id", "text"), benchmark, n, set_bytes
    ).select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.spans",
        F.sort_array("found.items").alias("items"),
    )


def drop_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    set_bytes: int = NGRAM_SET_TEXT_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram."""
    return (
        _scan_documents(documents, benchmark, n, set_bytes)
        .filter(F.size("found.spans") == 0)
        .select("row.*")
    )


def remove_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    set_bytes: int = NGRAM_SET_TEXT_BYTES,
) -> DataFrame:
    """Remove benchmark matches from ``text``, keeping every row. Clean and null texts are unchanged."""
    cleaned = replace_spans(
        F.col("row.text"), F.col("found.spans"), lambda span: F.lit("")
    )
    scanned = _scan_documents(documents, benchmark, n, set_bytes)
    return scanned.select(F.col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


class NgramSet:
    """Index of benchmark n-grams, storing hashes for fast lookup and words for exact verification."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, n: int):
        words = _tokenize_normalised(texts)
        counts = _ngram_counts(words, n)
        starts = arrays.concat_ranges(words.firsts[:-1], counts)
        sizes = np.repeat(np.minimum(words.counts, n), counts)
        self._sizes = np.unique(sizes).tolist()
        self._hashes = np.unique(words.run_hashes(starts, sizes))
        self._sieve = np.zeros(32 << len(self._hashes).bit_length(), bool)
        self._sieve[self._slot(self._hashes)] = True
        items_by_ngram = defaultdict(set)
        for ngram, item_idx in zip(
            words.joined(starts, sizes).to_pylist(), words.text_of[starts]
        ):
            items_by_ngram[ngram].add(item_ids[item_idx])
        self._items = {
            ngram: tuple(ids - {None}) for ngram, ids in items_by_ngram.items()
        }

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched item ids and matched spans for each text."""
        words = _tokenize_normalised(texts)
        starts, sizes = self._hashed_hits(words)
        matched_items = [set() for _ in range(len(texts))]
        verified = np.zeros(len(starts), bool)
        for i, (ngram, text_idx) in enumerate(
            zip(words.joined(starts, sizes).to_pylist(), words.text_of[starts])
        ):
            if ngram in self._items:
                verified[i] = True
                matched_items[text_idx].update(self._items[ngram])
        spans = _to_span_lists(
            words, *arrays.merge_spans(starts[verified], (starts + sizes)[verified])
        )
        item_ids = pa.array([list(ids) for ids in matched_items], pa.list_(pa.string()))
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), item_ids, spans], ["n_words", "items", "spans"]
        )

    def _hashed_hits(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and size of every window whose hash is in the set."""
        hits = [np.empty((2, 0), np.int64)]
        for size in self._sizes:
            starts = words.window_starts(size)
            hashes = words.run_hashes(starts, size)
            candidates = np.flatnonzero(self._sieve[self._slot(hashes)])
            nearest = self._hashes.take(
                np.searchsorted(self._hashes, hashes[candidates]), mode="clip"
            )
            hit_starts = starts[candidates[nearest == hashes[candidates]]]
            hits.append(np.stack([hit_starts, np.full(len(hit_starts), size)]))
        return tuple(np.hstack(hits))

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._sieve) - 1)


def _tokenize_normalised(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(texts, ALPHANUMERIC, fold_case=True)


def _ngram_counts(words: TokenizedBatch, n: int) -> np.ndarray:
    return np.where(words.counts > 0, np.maximum(words.counts - n + 1, 1), 0)


def _to_span_lists(
    words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert sorted, batch-relative word ranges to a list of spans per text."""
    text_idx = words.text_of[starts]
    continuation_bytes = np.flatnonzero(np.frombuffer(words.raw, np.uint8) >> 6 == 2)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    char_offset = to_code_points(words.text_starts[text_idx])
    word_offset = words.firsts[text_idx]
    start = to_code_points(words.starts[starts]) - char_offset
    stop = to_code_points(words.ends[ends - 1]) - char_offset
    spans = pa.StructArray.from_arrays(
        [start, stop, starts - word_offset, ends - word_offset], _SPAN_FIELDS
    )
    return arrays.to_list_array(spans, np.searchsorted(starts, words.firsts))


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, n: int, set_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in a ``found`` struct."""
    spark = documents.sparkSession

    def find_matches(ngrams: NgramSet) -> Column:
        broadcast_ngrams = spark.sparkContext.broadcast(ngrams)
        return make_text_udf(
            spark, lambda texts: broadcast_ngrams.value.scan(texts), _OVERLAP_SCHEMA
        )("row.text")

    ngram_sets = _iter_ngram_sets(benchmark, n, set_bytes)
    scanned = documents.select(F.struct("*").alias("row")).withColumn(
        "found", find_matches(next(ngram_sets))
    )
    for ngrams in ngram_sets:
        merged = F.struct(
            "found.n_words",
            F.array_union("found.items", "more.items").alias("items"),
            merge_spans(
                F.sort_array(F.concat("found.spans", "more.spans")), "end_word"
            ).alias("spans"),
        )
        scanned = (
            materialize(scanned)
            .withColumn("more", find_matches(ngrams))
            .select("row", merged.alias("found"))
        )
    return scanned


def _iter_ngram_sets(
    benchmark: DataFrame, n: int, set_bytes: int
) -> Iterator[NgramSet]:
    """Yield one or more n-gram sets, each built from at most roughly ``set_bytes`` of benchmark items."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    for partition in _parts(items, n, set_bytes):
        table = partition.toArrow()
        yield NgramSet(table["item_id"].to_pylist(), table["text"].combine_chunks(), n)


def _parts(items: DataFrame, n: int, set_bytes: int) -> list[DataFrame]:
    """Partition the items, preserving all n-grams. A partition exceeds ``set_bytes`` by at most its last chunk."""
    size = F.octet_length(F.concat_ws("", "item_id", "text")) + 1
    if (items.agg(F.sum(size)).first()[0] or 0) <= set_bytes:
        return [items]
    chunk_fn = partial(
        _chunk_items, n=n, ngrams=max(n, set_bytes // _CHUNK_SIZE_DIVISOR)
    )
    chunks = with_exclusive_prefix_sum(
        map_texts(items, chunk_fn, "item_id string, text string").distinct(),
        items.columns,
        weight=size,
    )
    partitioned = chunks.select(
        *items.columns, F.expr(f"before div {set_bytes}").alias("part")
    )
    partitioned, max_part = materialize_with_metric(partitioned, F.max("part"))
    return [
        partitioned.filter(F.col("part") == part) for part in range((max_part or 0) + 1)
    ]


def _chunk_items(batch: pa.RecordBatch, n: int, ngrams: int) -> Columns:
    """Split each item into chunks of up to ``ngrams`` n-grams. Chunks overlap so that no n-gram is lost."""
    words = _tokenize_normalised(batch["text"])
    chunk_counts = -(_ngram_counts(words, n) // -ngrams)
    item_idx = arrays.parent_indices(chunk_counts)
    offsets = ngrams * arrays.concat_ranges(0, chunk_counts)
    sizes = np.minimum(words.counts[item_idx] - offsets, ngrams + n - 1)
    return [
        batch["item_id"].take(item_idx),
        words.joined(words.firsts[item_idx] + offsets, sizes),
    ]
