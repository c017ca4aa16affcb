"""Document self-join and near-duplicate removal based on the Jaccard similarity of word n-grams.

Texts are split on ASCII whitespace, with A to Z lower-cased. Identical texts share one shingle set. The chosen-path
search groups candidate sets into *neighbourhoods*, within which the full shingle sets are compared. Every link
(similar pair) is therefore exact and is counted once, without materializing the pairs. Each set is shuffled as its
symmetric difference from the pivot, the first set in its neighbourhood.

A text shorter than the shingle size is a single shingle. Texts without words, including null and empty texts, match
nothing. The similarity threshold is inclusive. Rows that share an id count as one document (if their texts differ,
the one with the greatest SHA-256 is used), and rows with a null id are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import arrays, tiles
from shelfwise.llm.batches import Columns, map_slices, map_texts, eager_shuffle_cleanup
from shelfwise.llm.chosen_path import ChosenPath
from shelfwise.operators.graph import connected_components
from shelfwise.operators.joins import lookup, lookup_sparse, salted_join
from shelfwise.storage import materialize, materialize_and_clean_up

# Bytes of shingle differences per tile block, and columns per matrix multiplication over those shingles.
_BLOCK_BYTES = 1 << 20
_PRODUCT_COLUMNS = 2048


def cluster_documents(
    documents: DataFrame, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return each document's ``class_id`` (the minimum id in its connected component) and ``n_links`` (its degree)."""
    spark = documents.sparkSession
    with eager_shuffle_cleanup(spark):
        doc_digests, sets = _deduplicate_texts(documents)
        clusters = materialize_and_clean_up(
            spark,
            lambda: _cluster_sets(
                _compute_set_differences(documents, sets, search), search
            ),
        )
    duplicate_sets = sets.join(clusters, "set_id", "left").filter(
        (F.col("copies") > 1) | F.isnotnull("n_links")
    )
    return salted_join(doc_digests, duplicate_sets, "digest", "left").select(
        "doc_id",
        F.coalesce("first", "set_id", "doc_id").alias("class_id"),
        (
            F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
    )


def find_similar_pairs(
    documents: DataFrame, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return similar pairs of distinct texts as ``doc_id`` < ``other_id``, with their ``similarity``.

    Exact duplicates are represented by their minimum id.
    """

    def extract_pairs(batch: pa.RecordBatch) -> Columns:
        set_ids = batch["members"].flatten().field("set_id").to_numpy()
        pairs = []
        for tile, similarity in _iter_tile_similarities(batch):
            ids = set_ids[tile]
            left, right = np.nonzero(
                (similarity >= search.threshold) & (ids[:, None] < ids)
            )
            pairs.append((ids[left], ids[right], similarity[left, right]))
        return [np.concatenate(column) for column in zip(*pairs)]

    with eager_shuffle_cleanup(documents.sparkSession):
        differences = _compute_set_differences(
            documents, _deduplicate_texts(documents)[1], search
        )
        tiled = _tile_differences(
            _with_block_layout(differences.withColumn("settled", F.lit(False)), search)
        )
    return map_slices(
        tiled, extract_pairs, "doc_id bigint, other_id bigint, similarity double"
    )


def deduplicate_documents(
    documents: DataFrame, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep one row per cluster: the minimum id, with the text used for matching. Rows with a null id are kept."""
    drop_ids = materialize(
        cluster_documents(documents, search)
        .filter(F.col("doc_id") != F.col("class_id"))
        .select("doc_id")
    )
    repeated_ids = materialize(
        documents.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    unique_rows = lookup_sparse(
        documents, drop_ids.union(repeated_ids), ["doc_id"], "left_anti"
    )
    repeated_rows = lookup_sparse(
        documents, repeated_ids.subtract(drop_ids), ["doc_id"], "left_semi"
    )
    # Wrap the digest in a struct so that max_by ranks a null digest lowest instead of skipping the row.
    deduped = repeated_rows.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct(_text_digest())).alias("row")
    )
    return unique_rows.unionByName(deduped.select("row.*"))


def _text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, or null if it has no words."""
    return F.when(F.col("text").rlike(r"[^ \t-\r]"), F.unhex(F.sha2("text", 256)))


def _with_digests(documents: DataFrame) -> DataFrame:
    valid_docs = documents.filter(F.isnotnull("doc_id"))
    return valid_docs.select(
        F.col("doc_id").cast("bigint").alias("set_id"),
        _text_digest().alias("digest"),
        "text",
    )


def _deduplicate_texts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` per ``doc_id``, and the minimum id (``set_id``) and count (``copies``) per digest."""
    doc_digests = materialize(
        _with_digests(documents)
        .groupBy("set_id")
        .agg(F.max("digest"))
        .toDF("doc_id", "digest")
    )
    sets = (
        doc_digests.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
    )
    return doc_digests, materialize(sets)


def _compute_set_differences(
    documents: DataFrame, sets: DataFrame, search: ChosenPath
) -> DataFrame:
    """Return the ``size`` and symmetric ``difference`` from the pivot for every set in a ``neighbourhood``."""
    spark = documents.sparkSession
    texts = _with_digests(documents)

    def find_neighbourhoods() -> DataFrame:
        components = connected_components(search.links(texts, sets))
        with_pivots = components.union(components.select("first", "first").distinct())
        return with_pivots.toDF("set_id", "neighbourhood").join(sets, "set_id")

    def compute_differences() -> DataFrame:
        members = lookup_sparse(
            texts,
            materialize_and_clean_up(spark, find_neighbourhoods),
            ["set_id", "digest"],
        )
        members = materialize(members.drop("digest").dropDuplicates(["set_id"]))
        pivots = members.filter("set_id = neighbourhood").select(
            "neighbourhood", F.make_valid_utf8("text").alias("pivot")
        )
        schema = "neighbourhood bigint, set_id bigint, copies bigint, size bigint, difference binary, settled boolean"
        return map_texts(
            lookup(members, pivots, "neighbourhood"),
            partial(_diff_against_pivots, search=search),
            schema,
        )

    return materialize_and_clean_up(spark, compute_differences)


def _diff_against_pivots(batch: pa.RecordBatch, search: ChosenPath) -> Columns:
    def distinct_shingles(texts: pa.Array) -> list[np.ndarray]:
        tokens, counts = search.shingles(texts)
        sorted_shingles = map(np.sort, np.split(tokens, np.cumsum(counts)[:-1]))
        return [
            shingles[np.append(True, shingles[1:] != shingles[:-1])]
            for shingles in sorted_shingles
        ]

    pivots = batch["pivot"].dictionary_encode()
    pivot_sets = distinct_shingles(pivots.dictionary)
    rows = []
    for shingles, pivot in zip(
        distinct_shingles(batch["text"]),
        (pivot_sets[i] for i in pivots.indices.to_pylist()),
    ):
        difference = np.setxor1d(shingles, pivot, assume_unique=True)
        n_extra = (len(difference) + len(shingles) - len(pivot)) // 2
        # The intersection of two sets includes every pivot shingle that neither is missing, and their union is at
        # most the pivot plus their extra shingles. They meet the threshold if each uses at most half of the slack.
        is_settled = (
            len(difference) - n_extra + search.threshold * n_extra
            < (1 - search.threshold) * len(pivot) / 2
        )
        rows.append((len(shingles), difference.tobytes(), is_settled))
    return [
        batch["neighbourhood"],
        batch["set_id"],
        batch["copies"],
        *map(list, zip(*rows)),
    ]


def _with_block_layout(differences: DataFrame, search: ChosenPath) -> DataFrame:
    """Add each neighbourhood's block counts and ``settled_copies``. Blocks are sized by both row count and bytes."""
    load = F.greatest(
        F.lit(1 / search.bucket_limit), F.length("difference") / _BLOCK_BYTES
    )
    settled = F.col("settled")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    layouts = differences.groupBy("neighbourhood").agg(
        F.ceil(sum_if(load, ~settled)).alias("loose_blocks"),
        F.ceil(sum_if(load, settled)).alias("settled_blocks"),
        sum_if(F.col("copies"), settled).alias("settled_copies"),
    )
    return lookup(differences, layouts, "neighbourhood")


def _tile_differences(differences: DataFrame) -> DataFrame:
    return tiles.build_tiles(
        differences, "neighbourhood", "copies", "size", "difference"
    )


def _cluster_sets(differences: DataFrame, search: ChosenPath) -> DataFrame:
    """Return each set's ``n_links`` to documents with other texts and its cluster root ``first`` (null for roots)."""

    def count_links(batch: pa.RecordBatch) -> Columns:
        members = batch["members"].flatten()
        set_ids = members.field("set_id").to_numpy()
        copies = members.field("copies").to_numpy()
        leaders = set_ids.copy()
        n_links = np.zeros_like(copies)
        for tile, similarity in _iter_tile_similarities(batch):
            adjacency = similarity >= search.threshold
            leaders[tile] = tiles.find_component_roots(
                set_ids[tile], lambda i, others: adjacency[i, others]
            )
            n_links[tile] = adjacency @ copies[tile]
        return [set_ids, leaders, n_links]

    sets = _with_block_layout(differences, search)
    settled_links = sets.filter("settled").select(
        "set_id", "neighbourhood", F.col("settled_copies") - F.col("copies")
    )
    tile_links = map_slices(
        _tile_differences(sets),
        count_links,
        "set_id bigint, leader bigint, n_links bigint",
    )
    links = materialize(tile_links.union(settled_links))
    components = connected_components(
        links.select("set_id", "leader")
    ).withColumnRenamed("node", "set_id")
    return (
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "set_id", "left")
    )


def _iter_tile_similarities(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tile's slice and Jaccard similarity matrix, with 0 for self-pairs and pairs owned by other tiles."""
    members = batch["members"].flatten()
    sizes = members.field("size").to_numpy()
    blocks = members.field("block").to_numpy()
    for tile in tiles.iter_tile_slices(batch):
        data, offsets = arrays.get_bytes_and_offsets(members.field("difference")[tile])
        counts = np.diff(offsets) // 8
        distance = (
            counts[:, None]
            + counts
            - 2 * _count_shared_tokens(data.view(np.uint64), counts)
        )
        size_sum = sizes[tile, None] + sizes[tile]
        cross_block = blocks[tile, None] != blocks[tile]
        yield tile, (size_sum - distance) / (size_sum + distance) * (
            cross_block if cross_block.any() else ~np.eye(len(counts), dtype=bool)
        )


def _count_shared_tokens(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    _, token_ids, doc_freq = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = doc_freq[token_ids] > 1
    row = arrays.parent_indices(counts)[is_shared]
    column = (np.cumsum(doc_freq > 1) - 1)[token_ids[is_shared]]
    overlaps = np.zeros((len(counts), len(counts)))
    n_columns = np.count_nonzero(doc_freq > 1)
    for start in range(0, n_columns, _PRODUCT_COLUMNS):
        incidence = np.zeros(
            (len(counts), min(_PRODUCT_COLUMNS, n_columns - start)), np.float32
        )
        in_chunk = (column >= start) & (column < start + _PRODUCT_COLUMNS)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
