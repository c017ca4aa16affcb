"""Candidate generation for the Jaccard join, based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join" (2018).

Each run buckets the sets by a token sampled with the same MinHash function, so the collision probability of two
sets equals their similarity. Oversized buckets are split recursively on bucket-specific tokens with an average
fan-out of 1 / threshold, which keeps the expected number of paths shared by a similar pair at one. Small buckets
are searched by brute force over sketches. Runs execute in parallel and are repeated until the target recall is met.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import arrays, tiles
from shelfwise.llm.batches import Columns, map_slices, map_texts
from shelfwise.llm.words import TokenizedBatch
from shelfwise.operators.joins import lookup, lookup_unique
from shelfwise.storage import (
    materialize,
    materialize_with_metric,
    scratch_dir,
    scratch_scope,
)

# Number of two-byte tokens in a MinHash sketch.
_SKETCH_TOKENS = 128

# The initial run count assumes the planned depth. Buckets still oversized at the maximum depth are brute-forced.
_PLANNED_DEPTH = 8
_GREATEST_DEPTH = 24

_LEAF_SCHEMA = "bucket bigint, set_id bigint, sketch binary, leader bigint, n_loose bigint, n_settled bigint"


@dataclass(frozen=True)
class ChosenPath:
    """Candidate search that connects each pair with similarity >= ``threshold`` with probability >= ``recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_limit: int = 512

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.bucket_limit > 0
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], a recall in (0, 1) and positive sizes."
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and the count per text. A short text is one shingle."""
        words = TokenizedBatch(texts, fold_case=True)
        sizes = np.minimum(words.counts, self.shingle_words)
        counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        return (
            words.run_hashes(
                arrays.concat_ranges(words.firsts[:-1], counts),
                np.repeat(sizes, counts),
            ),
            counts,
        )

    def miss_rate(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no bucket in one run after ``depth`` splits."""
        fanout, extra_prob = divmod(1 / self.threshold, 1)
        miss_prob = 1 - self.threshold
        for _ in range(depth - 1):
            miss_prob = 1 - self.threshold * (
                1 - miss_prob**fanout * (1 - extra_prob + extra_prob * miss_prob)
            )
        return miss_prob

    def links(self, documents: DataFrame, sets: DataFrame) -> DataFrame:
        """Return a sparse edge list (``set_id``, ``leader``) connecting the sets with similar sketches.

        ``documents`` must have ``set_id``, ``digest`` and ``text`` columns. Only rows that match ``sets`` on
        ``set_id`` and ``digest`` are included.
        """
        spark = documents.sparkSession
        edge_dfs = []
        miss_prob = 1.0
        depth = _PLANNED_DEPTH
        max_miss_prob = 1 - self.recall - self._sketch_miss_rate
        while miss_prob > max_miss_prob:
            runs = math.ceil(
                math.log(max_miss_prob / miss_prob, max(self.miss_rate(depth), 1e-12))
            )
            sketch = partial(self._sketch, runs=runs, seed=len(edge_dfs))
            sketches = map_texts(
                documents,
                sketch,
                "set_id bigint, digest binary, roots array<bigint>, sketch binary",
            )
            leaves_dir = scratch_dir(spark, "leaves")
            with scratch_scope(spark):
                sketches = materialize(
                    lookup_unique(sketches, sets, ["set_id", "digest"], "left_semi")
                )
                leaf_paths = self._leaves(sketches, leaves_dir)
            # Read all depths in one scan: each scan and broadcast in a plan costs megabytes of driver memory.
            edge_dfs.append(
                self._search(spark.read.schema(_LEAF_SCHEMA).parquet(*leaf_paths))
            )
            depth = len(leaf_paths)
            miss_prob *= self.miss_rate(depth) ** runs
        return reduce(DataFrame.union, edge_dfs)

    @property
    def _sketch_miss_rate(self) -> float:
        return min(self.recall, 1 - self.recall) / 1000

    @property
    def _least_agreement(self) -> int:
        """Minimum number of matching tokens. A pair at the threshold falls short at most at the sketch miss rate."""
        n, p = _SKETCH_TOKENS, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self._sketch_miss_rate for prob in cdf)

    def _sketch(self, batch: pa.RecordBatch, runs: int, seed: int) -> Columns:
        """Compute each text's root bucket per run and its sketch for deeper splits, skipping texts without words."""
        tokens, counts = self.shingles(batch["text"])
        starts = arrays.lengths_to_offsets(counts)[:-1][counts > 0]
        batch = batch.filter(counts > 0)
        coeffs = np.random.default_rng(seed).integers(
            2**64, size=runs + _SKETCH_TOKENS, dtype=np.uint64
        ) | np.uint64(1)

        def minhash(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    np.minimum.reduceat(values * multiplier, starts)
                    for multiplier in multipliers
                ]
            )

        roots = arrays.mix64(minhash(tokens, coeffs[:runs]) + coeffs[:runs]).view(
            np.int64
        )
        sketches = minhash(
            tokens.astype(np.uint32), coeffs[runs:].astype(np.uint32)
        ).astype(np.uint16)
        row_offsets = np.arange(len(batch) + 1)
        return [
            batch["set_id"],
            batch["digest"],
            arrays.to_list_array(roots.ravel(), row_offsets * runs),
            arrays.to_binary_array(sketches, row_offsets * 2 * _SKETCH_TOKENS),
        ]

    def _leaves(self, sketches: DataFrame, output_dir: str) -> list[str]:
        """Write the sets in leaf buckets to ``output_dir``, one Parquet table per depth, and return the paths."""
        roots = sketches.select("set_id", F.explode("roots").alias("bucket"))
        collisions = (
            roots.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
        )
        level = lookup(roots, collisions, "bucket", "left_semi").join(
            sketches.select("set_id", "sketch"), "set_id"
        )
        level = level.withColumn("leader", F.lit(None).cast("bigint"))
        paths = []
        while True:
            level = materialize(level)
            bucket_stats = level.groupBy("bucket").agg(
                F.count_if(F.isnull("leader")).alias("n_loose"),
                F.count("leader").alias("n_settled"),
                F.min_by("set_id", F.xxhash64("bucket", "set_id")).alias("pivot"),
            )
            needs_split = (F.coalesce("n_loose", F.lit(0)) > self.bucket_limit) & (
                len(paths) + 1 < _GREATEST_DEPTH
            )
            large_buckets = bucket_stats.filter(
                F.col("n_loose") + F.col("n_settled") > self.bucket_limit
            )
            large_buckets, n_to_split = materialize_with_metric(
                large_buckets, F.count_if(needs_split)
            )
            with_stats = lookup(level, large_buckets, "bucket", "left")
            paths.append(f"{output_dir}/{len(paths)}")
            with_stats.filter(~needs_split).drop("pivot").write.parquet(paths[-1])
            if not n_to_split:
                return paths
            level = self._split(with_stats.filter(needs_split))

    def _split(self, oversized: DataFrame) -> DataFrame:
        """Assign sets to child buckets. A set whose sketch is similar to its bucket's pivot gets it as ``leader``."""
        min_matches = self._least_agreement

        @F.arrow_udf("boolean")
        def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                _count_matching_tokens(_decode_sketches(left), _decode_sketches(right))
                >= min_matches
            )

        def child_bucket(branch: Column) -> Column:
            token_idx = F.pmod(F.hash("bucket", branch), _SKETCH_TOKENS)
            return F.xxhash64(
                "bucket", branch, F.substring("sketch", 2 * token_idx + 1, 2)
            )

        fanout = F.floor(1 / self.threshold + F.xxhash64("bucket") / 2.0**64 + 0.5)
        pivots = oversized.filter(F.col("set_id") == F.col("pivot")).select(
            "bucket", F.col("sketch").alias("near")
        )
        return (
            lookup(oversized, pivots.dropDuplicates(["bucket"]), "bucket")
            .withColumn("leader", F.when(is_similar("sketch", "near"), F.col("pivot")))
            .select(
                "set_id",
                F.explode(F.transform(F.sequence(F.lit(1), fanout), child_bucket)),
                "sketch",
                "leader",
            )
            .withColumnRenamed("col", "bucket")
        )

    def _search(self, leaves: DataFrame) -> DataFrame:
        """Compare sketches by brute force within each bucket.

        Sets with a leader are already connected through it, so comparisons between them can be skipped.
        """
        min_matches = self._least_agreement

        def find_edges(batch: pa.RecordBatch) -> Columns:
            members = batch["members"].flatten()
            set_ids = members.field("set_id").to_numpy()
            tokens = _decode_sketches(members.field("sketch"))
            leaders = set_ids.copy()
            for tile in tiles.iter_tile_slices(batch):
                sketches = tokens[tile]
                leaders[tile] = tiles.find_component_roots(
                    set_ids[tile],
                    lambda i, others: _count_matching_tokens(
                        sketches[others], sketches[i]
                    )
                    >= min_matches,
                )
            return [set_ids[set_ids != leaders], leaders[set_ids != leaders]]

        layout = {
            "settled": F.isnotnull("leader") & F.isnotnull("n_settled"),
            "loose_blocks": F.coalesce(
                F.ceil(F.col("n_loose") / self.bucket_limit), F.lit(1)
            ),
            "settled_blocks": F.coalesce(
                F.ceil(F.col("n_settled") / self.bucket_limit), F.lit(0)
            ),
        }
        tiled = tiles.build_tiles(leaves.withColumns(layout), "bucket", "sketch")
        pivot_edges = leaves.select("set_id", "leader").dropna()
        return map_slices(tiled, find_edges, "set_id bigint, leader bigint").union(
            pivot_edges
        )


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    return (
        arrays.get_bytes_and_offsets(sketches)[0]
        .view(np.uint16)
        .reshape(-1, _SKETCH_TOKENS)
    )


def _count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).view(np.uint8).sum(axis=1, dtype=np.uint8)
