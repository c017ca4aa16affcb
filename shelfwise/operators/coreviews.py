"""For each book, find the books that share the most reviewers with it.

Pairing all books of every reviewer is quadratic, and one account may have reviewed the whole catalog, so prolific
reviewers are excluded from the self-join. Each book instead gets a *signature*, the sorted indices of its prolific
reviewers, and its candidates come from two sources:

* Pairs that share a non-prolific reviewer are enumerated, and their signature overlap is added to their count.
* Any other candidate shares only prolific reviewers, and can qualify only if it is in the top ``k`` by overlap. These
  are found by matrix multiplication over blocks of each prolific reviewer's books, emitting only the top few per book.
  Only the first ``k + 1`` books with a given signature are considered, since they win every tie-break against the rest.

All reviewers are counted and the result is exact. The row count grows with the number of (book, reviewer) pairs. The
multiplication cost is quadratic in a prolific reviewer's distinct signatures, and is distributed across tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import lookup, tiled_join
from shelfwise.operators.ranking import top_per_group, top_rows
from shelfwise.session import distribute_package
from shelfwise.storage import materialize, materialize_with_metric

MIN_SHARED = 2

# Maximum signature length. Any reviewer beyond this limit accounts for less than 1 / _MOST_PROLIFIC
# of the (book, reviewer) pairs and goes through the regular self-join.
_MOST_PROLIFIC = 1024
_BLOCK_BOOKS = 2048


def top_co_reviewed_books(
    reviews: DataFrame, k: int = 5, prolific_above: int = 256
) -> DataFrame:
    """Return each book's top ``k`` matches by ``shared`` reviewers (at least two), with their ``jaccard`` index.

    Reviewers of more than ``prolific_above`` books count as prolific. This affects performance, never the result.
    """
    interactions = materialize(
        reviews.select("asin", "reviewer_id").dropna().distinct()
    )
    candidates = find_candidate_pairs(interactions, k, prolific_above).filter(
        F.col("shared") >= MIN_SHARED
    )
    pair_counts = candidates.groupBy("asin", "other_asin").agg(
        F.max("shared").alias("shared")
    )
    top_pairs = materialize(
        top_per_group(pair_counts, "asin", k, F.desc("shared"), "other_asin")
    )
    reviewer_counts = interactions.groupBy("asin").agg(F.count("*").alias("readers"))
    jaccard = F.col("shared") / (
        F.col("readers") + F.col("other_readers") - F.col("shared")
    )
    return lookup(
        lookup(top_pairs, reviewer_counts, "asin"),
        reviewer_counts.toDF("other_asin", "other_readers"),
        "other_asin",
    ).select("asin", "place", "other_asin", "shared", jaccard.alias("jaccard"))


def find_candidate_pairs(
    interactions: DataFrame, k: int, prolific_above: int
) -> DataFrame:
    """Return a superset of each book's top ``k`` pairs, with ``shared`` reviewer counts.

    If a pair appears twice, the larger count is the correct one.
    """
    activity = (
        interactions.groupBy("reviewer_id")
        .agg(F.count("*").alias("books"))
        .filter(F.col("books") > prolific_above)
    )
    prolific, num_prolific = materialize_with_metric(
        top_rows(activity, _MOST_PROLIFIC, -F.col("books"), "reviewer_id"), F.count("*")
    )
    if not num_prolific:
        return _count_shared_reviewers(interactions)

    indexed = interactions.join(F.broadcast(prolific), "reviewer_id")
    signatures = materialize(
        indexed.groupBy("asin").agg(
            F.sort_array(F.collect_list("place")).alias("signature")
        )
    )
    pairs = _count_shared_reviewers(
        materialize(
            interactions.join(F.broadcast(prolific), "reviewer_id", "left_anti")
        )
    )
    for join_key in ("asin", "other_asin"):
        key_distribution = interactions.select(F.col("asin").alias(join_key))
        pairs = lookup(
            pairs,
            signatures.toDF(join_key, f"of_{join_key}"),
            join_key,
            "left",
            key_distribution,
        )
    overlap = F.coalesce(
        F.array_size(F.array_intersect("of_asin", "of_other_asin")), F.lit(0)
    )
    enumerated_pairs = pairs.select(
        "asin", "other_asin", (F.col("shared") + overlap).alias("shared")
    )
    return enumerated_pairs.unionByName(_top_k_overlaps(signatures, k))


def _count_shared_reviewers(interactions: DataFrame) -> DataFrame:
    return (
        tiled_join(
            interactions,
            interactions.withColumnRenamed("asin", "other_asin"),
            "reviewer_id",
        )
        .filter(F.col("asin") != F.col("other_asin"))
        .groupBy("asin", "other_asin")
        .agg(F.count("*").alias("shared"))
    )


def _top_k_overlaps(signatures: DataFrame, k: int) -> DataFrame:
    """Return a superset of each book's top ``k`` matches by signature overlap."""
    distribute_package(signatures.sparkSession)
    candidates = top_per_group(
        signatures.filter(F.size("signature") >= MIN_SHARED), "signature", k + 1, "asin"
    )
    candidates = materialize(candidates)
    reviewer_books = candidates.withColumn("reader", F.explode("signature"))
    block_counts = reviewer_books.groupBy("reader").agg(
        F.ceil(F.count("*") / _BLOCK_BOOKS).alias("blocks")
    )
    blocks = materialize(
        reviewer_books.join(F.broadcast(block_counts), "reader")
        .groupBy("reader", F.pmod(F.xxhash64("asin"), F.col("blocks")))
        .agg(F.sort_array(F.collect_list(F.struct("asin", "signature"))).alias("books"))
        .select("reader", "books")
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, candidate_block in zip(batch["books"], batch["offers"]):
                yield _top_k_in_tile(query_block.values, candidate_block.values, k + 1)

    tiles = tiled_join(blocks, blocks.toDF("reader", "offers"), "reader", tile_side=4)
    overlaps = tiles.mapInArrow(
        search_tiles, "asin string, other_asin string, shared bigint"
    ).distinct()
    top_pairs = top_per_group(
        overlaps, "asin", k + 1, F.desc("shared"), "other_asin"
    ).drop("place")
    by_signature = top_pairs.join(
        candidates.filter(F.col("place") == 1), "asin"
    ).select("signature", "other_asin", "shared")
    return (
        lookup(signatures, by_signature, "signature")
        .filter(F.col("asin") != F.col("other_asin"))
        .drop("signature")
    )


def _top_k_in_tile(
    queries: pa.StructArray, candidates: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Return each query book's ``k`` largest overlaps. Candidates are sorted by ASIN; ties go to the earlier one."""

    def build_indicator_matrix(books: pa.StructArray) -> np.ndarray:
        signatures = books.field("signature")
        matrix = np.zeros((len(books), _MOST_PROLIFIC + 1), np.float32)
        matrix[
            np.repeat(np.arange(len(books)), signatures.value_lengths()),
            signatures.flatten().to_numpy(),
        ] = 1
        return matrix

    left = build_indicator_matrix(queries)
    right = build_indicator_matrix(candidates)
    reviewer_mask = left.any(axis=0)
    shared = left[:, reviewer_mask] @ right[:, reviewer_mask].T
    k = min(k, len(candidates))
    sort_keys = np.arange(len(candidates), dtype=np.float32) - shared * len(candidates)
    rows, cols = np.nonzero(
        (sort_keys <= np.partition(sort_keys, k - 1, axis=1)[:, [k - 1]])
        & (shared >= MIN_SHARED)
    )
    arrays = [
        queries.field("asin").take(rows),
        candidates.field("asin").take(cols),
        shared[rows, cols].astype(np.int64),
    ]
    return pa.record_batch(arrays, ["asin", "other_asin", "shared"])
