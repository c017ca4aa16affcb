"""Substring deduplication: remove passages that also occur in a document with a smaller id.

Words are split on ASCII whitespace and compared without normalisation. A word is removed if a 50-word window
containing it also occurs in an earlier document. Windows are matched against the original input, before removal.

1. *Find candidates.* A window's anchor is the minimum hash of its n-grams, so identical windows have the same
   anchor, and a run of about 16 windows shares one. Only anchors are aggregated over the whole corpus.
2. *Confirm.* Windows with repeated anchors are counted. Duplicate windows that always occur consecutively are
   merged into passages, whose text is extracted from their owner, the earliest document containing them.
3. *Locate.* Documents that share passages are sharded together. Each shard's passages are compiled into
   Aho-Corasick automata, which scan its documents in full. Hashes are only used for routing: removal requires an
   exact match. A document that is not assigned to a shard cannot contain a passage to remove.

Null or empty texts have no words, and texts shorter than a window keep every word. Repeats within a document are
kept. Every input row is returned; rows that share an id are processed separately and are not deduplicated against
each other. Rows with a null id keep every word and do not affect other rows. An empty table returns no rows.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import arrays
from shelfwise.llm.batches import Columns, map_texts, eager_shuffle_cleanup
from shelfwise.llm.expressions import sanitize_text
from shelfwise.llm.words import TokenizedBatch
from shelfwise.operators.joins import lookup, lookup_sparse
from shelfwise.operators.ranking import with_exclusive_prefix_sum
from shelfwise.storage import materialize, materialize_and_clean_up

# Per-shard limits, as a task loads one shard at a time. The byte limit excludes the shard's last document.
SHARD_DOCUMENTS = 128
SHARD_BYTES = 8 << 20

# Bytes of pattern text per automaton (which uses about 50 times as much memory), and windows per pattern.
_AUTOMATON_BYTES = 1 << 20
_PATTERN_WINDOWS = 1000

_SPANS = "spans array<struct<start: bigint, end: bigint>>"


def remove_duplicate_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return each row's ``n_words``, ``n_removed``, removed word ``spans`` and space-joined ``kept`` words."""
    spark = documents.sparkSession
    # A row's origin plus a word's index gives that word a corpus-wide address.
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    texts = texts.withColumn("origin", F.shiftright(F.xxhash64("doc_id", "text"), 2))

    def compute_spans() -> DataFrame:
        candidates = materialize_and_clean_up(
            spark,
            lambda: _find_candidate_texts(texts.filter(F.isnotnull("doc_id")), window),
        )
        schema = "doc_id bigint, unit bigint, address bigint, windows int"
        units = materialize(
            map_texts(candidates, partial(_build_match_units, window=window), schema)
        )
        return _find_duplicate_spans(
            candidates.drop("anchors"),
            units,
            materialize(_confirm_duplicate_passages(units)),
            window,
        )

    with eager_shuffle_cleanup(spark):
        spans = materialize_and_clean_up(spark, compute_spans)
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, {_SPANS}, kept string"
    return map_texts(
        lookup_sparse(texts, spans, ["doc_id", "origin"], "left"), _remove_spans, schema
    )


def _find_anchor_runs(
    words: TokenizedBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, window count and anchor of each run of windows with the same anchor."""
    ngram_size = max(1, window * 2 // 5)
    min_hashes = words.run_hashes(np.arange(len(words) - ngram_size + 1), ngram_size)
    width = 1
    while width <= window - ngram_size:
        step = min(width, window - ngram_size + 1 - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    starts = words.window_starts(window)
    anchors = min_hashes[starts].view(np.int64)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        np.diff(words.text_of[starts]) != 0
    )
    return (
        starts[is_run_start],
        np.diff(np.flatnonzero(is_run_start), append=len(starts)),
        anchors[is_run_start],
    )


def _find_candidate_texts(texts: DataFrame, window: int) -> DataFrame:
    """Return texts that share ``anchors`` with others. An anchor is ``uniform`` if all its runs are identical."""

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        words = TokenizedBatch(batch["text"])
        starts, n_windows, anchors = _find_anchor_runs(words, window)
        run_hashes = words.run_hashes(starts, n_windows + window - 1).view(np.int64)
        return [batch["doc_id"].take(words.text_of[starts]), anchors, run_hashes]

    def find_shared_anchors() -> DataFrame:
        schema = "doc_id bigint, anchor bigint, stretch bigint"
        runs = materialize(map_texts(texts.drop("origin"), extract_anchors, schema))
        repeated_anchors = (
            runs.groupBy("anchor")
            .agg(
                _has_multiple_values("doc_id").alias("recurs"),
                (~_has_multiple_values("stretch")).alias("uniform"),
            )
            .filter("recurs")
        )
        doc_anchors = lookup(runs.drop("stretch"), repeated_anchors, "anchor")
        return doc_anchors.groupBy("doc_id").agg(
            F.collect_set(F.struct("anchor", "uniform")).alias("anchors")
        )

    candidates = lookup_sparse(
        texts,
        materialize_and_clean_up(texts.sparkSession, find_shared_anchors),
        ["doc_id"],
    )
    return candidates.dropDuplicates(["doc_id", "origin"])


def _build_match_units(batch: pa.RecordBatch, window: int) -> Columns:
    """Build match units for shared anchors: one per run if the anchor is uniform, otherwise one per window."""
    words = TokenizedBatch(batch["text"])
    shared_anchors = batch["anchors"].flatten()
    starts, n_windows, anchors = _find_anchor_runs(words, window)
    uniform = shared_anchors.field("uniform").take(
        pc.index_in(anchors, shared_anchors.field("anchor"))
    )
    is_uniform, is_nonuniform = (
        np.asarray(flags.fill_null(False)) for flags in (uniform, pc.invert(uniform))
    )
    window_starts = arrays.concat_ranges(
        starts[is_nonuniform], n_windows[is_nonuniform]
    )
    starts = np.append(starts[is_uniform], window_starts)
    n_windows = np.append(n_windows[is_uniform], np.ones_like(window_starts))
    text_idx = words.text_of[starts]
    addresses = batch["origin"].to_numpy()[text_idx] + starts - words.firsts[text_idx]
    unit_hashes = words.run_hashes(starts, n_windows + window - 1).view(np.int64)
    return [batch["doc_id"].take(text_idx), unit_hashes, addresses, n_windows]


def _confirm_duplicate_passages(units: DataFrame) -> DataFrame:
    """Return each duplicate passage's first ``unit``, ``owner``, and ``address`` and ``windows`` in that owner."""

    def sum_hashes(address: Column) -> Column:
        return F.sum(F.shiftright(F.xxhash64(address), 24))

    unit_stats = units.groupBy("unit").agg(
        _has_multiple_values("doc_id").alias("recurs"),
        F.min("doc_id").alias("owner"),
        F.min_by("address", "doc_id").alias("address"),
        F.max("windows").alias("windows"),
        sum_hashes(F.col("address")).alias("starts_at"),
        sum_hashes(F.col("address") + F.col("windows")).alias("followed_at"),
    )
    # A unit extends a passage if its start addresses exactly match the previous unit's end addresses.
    owner_window = Window.partitionBy("owner").orderBy("address")
    first_unit = F.when(
        ~F.col("starts_at").eqNullSafe(F.lag("followed_at").over(owner_window)),
        F.col("unit"),
    )
    return (
        unit_stats.filter("recurs")
        .withColumn("unit", first_unit)
        .withColumn(
            "unit",
            F.last("unit", True).over(
                owner_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("owner", "unit")
        .agg(F.min("address").alias("address"), F.sum("windows").alias("windows"))
    )


def _find_duplicate_spans(
    candidates: DataFrame, units: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Return the word spans that each candidate shares with earlier documents."""
    duplicate_units = lookup(units, passages.select("unit", "owner"), "unit").filter(
        "doc_id > owner"
    )
    routes = materialize(
        duplicate_units.groupBy("doc_id").agg(
            F.collect_set("unit").alias("units"), F.mode("owner").alias("source")
        )
    )
    doc_shards = materialize_and_clean_up(
        candidates.sparkSession,
        lambda: _assign_shards(routes.drop("units"), candidates),
    )
    passages_by_owner = passages.groupBy(F.col("owner").alias("doc_id")).agg(
        F.collect_list(F.struct("unit", "address", "windows")).alias("passages")
    )
    extract = partial(_extract_patterns, window=window)
    patterns = map_texts(
        lookup_sparse(candidates, passages_by_owner, ["doc_id"]),
        extract,
        "unit bigint, owner bigint, text string",
    )
    shard_units = (
        routes.join(doc_shards, "doc_id")
        .select("shard", F.explode("units").alias("unit"))
        .distinct()
    )
    sharded_patterns = lookup(shard_units, patterns, "unit").drop("unit")
    sharded_texts = lookup_sparse(
        candidates, doc_shards.withColumnRenamed("shard", "own_shard"), ["doc_id"]
    )
    shards = sharded_texts.groupBy("own_shard").cogroup(
        sharded_patterns.groupBy("shard")
    )
    return shards.applyInArrow(
        _match_patterns, f"doc_id bigint, origin bigint, {_SPANS}"
    )


def _assign_shards(sources: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each document a ``shard``, colocating those with the same ``source`` as they need similar patterns."""
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    weight = F.greatest("bytes", F.lit(SHARD_BYTES // SHARD_DOCUMENTS))
    doc_offsets = with_exclusive_prefix_sum(
        materialize(sources.join(sizes, "doc_id")), ["source", "doc_id"], weight=weight
    )
    return doc_offsets.select(
        "doc_id", F.expr(f"before div {SHARD_BYTES}").alias("shard")
    )


def _extract_patterns(batch: pa.RecordBatch, window: int) -> Columns:
    """Extract each passage's text from its owner, splitting long passages into overlapping patterns."""
    words = TokenizedBatch(batch["text"])
    passages = batch["passages"].flatten()
    text_idx = arrays.parent_indices(batch["passages"].value_lengths().to_numpy())
    starts = passages.field("address").to_numpy() - batch["origin"].to_numpy()[text_idx]
    n_windows = passages.field("windows").to_numpy()
    in_bounds = (starts >= 0) & (
        starts + n_windows + window - 1 <= words.counts[text_idx]
    )
    n_patterns = -(n_windows // -_PATTERN_WINDOWS) * in_bounds
    passage_idx = arrays.parent_indices(n_patterns)
    offsets = _PATTERN_WINDOWS * arrays.concat_ranges(0, n_patterns)
    sizes = np.minimum(n_windows[passage_idx] - offsets, _PATTERN_WINDOWS) + window - 1
    patterns = words.joined(
        (words.firsts[text_idx] + starts)[passage_idx] + offsets, sizes
    )
    return [
        passages.field("unit").take(passage_idx),
        batch["doc_id"].take(text_idx[passage_idx]),
        patterns,
    ]


def _match_patterns(texts: pa.Table, patterns: pa.Table) -> pa.Table:
    """Match a shard's texts against its patterns with Aho-Corasick, and merge each text's matches into spans."""
    words = TokenizedBatch(texts["text"].combine_chunks())
    doc_ids = texts["doc_id"].to_numpy()
    vocabulary = words.take(np.arange(len(words))).dictionary_encode()
    encoded_texts = _encode_words(vocabulary.indices, words)
    matches = [(np.empty(0, np.int64),) * 2]
    for chunk in arrays.cut(
        pc.binary_length(patterns["text"]).to_numpy(), _AUTOMATON_BYTES
    ):
        pattern_words = TokenizedBatch(patterns["text"][chunk].combine_chunks())
        owners = patterns["owner"][chunk].to_numpy()
        word_ids = pc.index_in(
            pattern_words.take(np.arange(len(pattern_words))), vocabulary.dictionary
        )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(
            _encode_words(word_ids.fill_null(len(vocabulary.dictionary)), pattern_words)
        ):
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()
        for encoded_text, doc_id, text_offset in zip(
            encoded_texts, doc_ids, words.firsts
        ):
            last_symbol, pattern = (
                np.array(list(automaton.iter(encoded_text)), np.int64).reshape(-1, 2).T
            )
            ends = text_offset + last_symbol // 4 + 1
            has_earlier_owner = owners[pattern] < doc_id
            matches.append(
                arrays.merge_spans(
                    (ends - pattern_words.counts[pattern])[has_earlier_owner],
                    ends[has_earlier_owner],
                )
            )
    starts, ends = arrays.merge_spans(*map(np.concatenate, zip(*matches)))
    text_offsets = words.firsts[words.text_of[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    span_lists = arrays.to_list_array(spans, np.searchsorted(starts, words.firsts))
    return pa.table(
        {"doc_id": texts["doc_id"], "origin": texts["origin"], "spans": span_lists}
    )


def _encode_words(word_ids: pa.Array, words: TokenizedBatch) -> list[str]:
    """Encode each text as four base-128 digits per word id, flagging the first so matches align on word boundaries."""
    digits = (
        word_ids.to_numpy()[:, None] >> np.arange(0, 28, 7, dtype=np.int32) & 127
    ).astype(np.uint8)
    digits[:, 0] |= 128
    return [
        part.tobytes().decode("latin-1")
        for part in np.split(digits, words.firsts[1:-1])
    ]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = TokenizedBatch(batch["text"])
    spans = batch["spans"].flatten()
    span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    starts = spans.field("start").to_numpy()
    ends = spans.field("end").to_numpy()
    removed_idx = arrays.concat_ranges(
        np.repeat(words.firsts[:-1], span_counts) + starts, ends - starts
    )
    kept_idx = np.delete(np.arange(len(words)), removed_idx)
    n_kept = np.diff(np.searchsorted(kept_idx, words.firsts))
    span_lists = arrays.to_list_array(spans, arrays.lengths_to_offsets(span_counts))
    return [
        batch["doc_id"],
        words.counts,
        words.counts - n_kept,
        span_lists,
        words.join(kept_idx, n_kept),
    ]


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)
