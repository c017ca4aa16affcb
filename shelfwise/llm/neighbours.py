"""Approximate nearest neighbours by inner product: Babenko and Lempitsky, "The Inverted Multi-Index" (2012).

Each half of a vector is quantised by a separate k-means model, and the pair of centroids identifies its cell. A
query uses a heap to probe cells in order of summed centroid distance until it reaches the candidate budget, then
reranks the candidates by exact score. Distance is the negated inner product. Cells are laid out contiguously across
equal-sized shards, so a cell with many duplicates spans many shards. A query reads only the shards of its cells.

Vectors are dropped if they are null or zero, have a null id, contain a null or non-finite component, or differ from
the most common length. Rows are deduplicated by id, keeping the greatest vector. Results exclude the query's own
id, ties are broken by the smaller id, and an empty index or query set returns no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import arrays
from shelfwise.llm.batches import Columns, map_slices
from shelfwise.llm.examples import sample
from shelfwise.operators.joins import lookup
from shelfwise.operators.ranking import top_per_group
from shelfwise.storage import materialize, create_small_dataframe

# Number of queries per task and per matrix multiplication.
_TASK_QUERIES = 4096
_BLOCK_QUERIES = 256

# Each shard emits k results per query, so much smaller shards would emit nearly every candidate they score.
_LEAST_SHARD_ENTRIES = 256

_FOUND = "query_id bigint, vec_id bigint, cell bigint, score double"


@dataclass(frozen=True)
class Quantiser:
    """The centroids of both vector halves, and the number of entries in each cell."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield non-empty cells, nearest first, each with the total number of entries in the preceding cells."""
        first, second = np.split(-query, [self.first.shape[1]])
        rows, columns = (
            sorted(zip(d.tolist(), range(len(d))))
            for d in (self.first @ first, self.second @ second)
        )
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        entries_seen = 0
        while heap:
            _, row, column = heapq.heappop(heap)
            cell = rows[row][1] * len(columns) + columns[column][1]
            if size := self.sizes.item(cell):
                yield cell, entries_seen
                entries_seen += size
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """A quantiser and the indexed ``entries``: ``vec_id``, ``embedding``, ``cell`` and ``shard``."""

    quantiser: Quantiser
    entries: DataFrame
    shard_entries: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_centroids: int = 1024,
        sample_size: int = 20_000,
        shard_entries: int = 8192,
    ) -> MultiIndex:
        """Build an index from ``vec_id`` and ``embedding``, fitting centroids on at most ``sample_size`` rows.

        Cells average about 16 entries until each half reaches ``max_centroids``, whose square bounds the broadcast
        size. Shards hold about ``shard_entries`` entries, or fewer if that would leave shuffle partitions idle.
        """
        spark = vectors.sparkSession
        valid_df = materialize(_clean_vectors(vectors))
        length_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dimensions, count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (2, 0)
        valid_df = valid_df.filter(F.size("embedding") == dimensions)
        training_vectors = _to_matrix(
            sample(valid_df, sample_size, "vec_id").toArrow()["embedding"], dimensions
        )
        n_centroids = min(max_centroids, math.isqrt(count // 16) + 1)
        codebooks = (
            _fit_kmeans(half, n_centroids)
            for half in np.hsplit(training_vectors, [dimensions // 2])
        )
        quantiser = Quantiser(*codebooks, sizes=np.empty(0))

        def assign_cells(batch: pa.RecordBatch) -> Columns:
            return [
                *batch.columns,
                quantiser.cells_of(_to_matrix(batch["embedding"], dimensions)),
            ]

        assigned = materialize(
            map_slices(
                valid_df,
                assign_cells,
                "vec_id bigint, embedding array<double>, cell bigint",
            )
        )
        cell_counts = assigned.groupBy("cell").count().toArrow()
        cells = cell_counts["cell"].to_numpy()
        sizes = np.zeros(len(quantiser.first) * len(quantiser.second), np.int64)
        sizes[cells] = cell_counts["count"].to_numpy()
        columns = {
            "cell": cells,
            "offset": arrays.lengths_to_offsets(sizes)[cells],
            "size": sizes[cells],
        }
        layout = create_small_dataframe(
            spark, columns, "cell bigint, offset bigint, size bigint"
        )
        entries = assigned.join(F.broadcast(layout), "cell")
        shard_entries = min(
            shard_entries,
            max(
                _LEAST_SHARD_ENTRIES,
                math.ceil(count / _get_shuffle_partitions(vectors)),
            ),
        )
        shard = F.expr(
            f"(offset + pmod(xxhash64(vec_id), size)) div {shard_entries}"
        ).alias("shard")
        return cls(
            replace(quantiser, sizes=sizes),
            entries.select("vec_id", "embedding", "cell", shard),
            shard_entries,
        )

    @property
    def dimensions(self) -> int:
        """The length of the indexed vectors."""
        return self.quantiser.first.shape[1] + self.quantiser.second.shape[1]

    def budget_for(
        self, queries: DataFrame, k: int, recall: float = 0.96, sample_size: int = 256
    ) -> int:
        """Estimate the candidate budget needed to reach ``recall``, using brute-force search on sampled queries."""
        query_sample = sample(self._fitting(queries), sample_size, "vec_id").toArrow()
        dimensions = self.dimensions
        query_ids = query_sample["vec_id"].to_numpy()
        vectors = _to_matrix(query_sample["embedding"], dimensions)

        def search_brute_force(batch: pa.RecordBatch) -> Columns:
            candidates = _to_matrix(batch["embedding"], dimensions)
            return _select_top_k(
                query_ids, vectors, batch, candidates, vectors @ candidates.T, k
            )

        ground_truth = _rank_neighbours(
            map_slices(self.entries, search_brute_force, _FOUND), k
        ).toArrow()
        depths = []
        for query_id, vector in zip(query_ids, vectors):
            target_cells = (
                ground_truth["cell"]
                .to_numpy()[ground_truth["query_id"].to_numpy() == query_id]
                .tolist()
            )
            unvisited = set(target_cells)
            traversal = self.quantiser.traverse(vector)
            while unvisited:
                cell, entries_seen = next(traversal)
                unvisited.discard(cell)
                depths += [entries_seen + 1] * target_cells.count(cell)
        return max(k + 1, int(np.quantile(depths or [0], recall, method="higher")))

    def search(
        self, queries: DataFrame, k: int, budget: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and the exact ``score``."""
        probes = materialize(
            self._probes(queries, max(k + 1, budget or self.budget_for(queries, k)))
        )
        tasks = materialize(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / _TASK_QUERIES).alias("tasks")
            )
        )
        query_df = lookup(probes, tasks, "shard").withColumn(
            "task", F.pmod(F.xxhash64("query_id"), F.col("tasks"))
        )
        entry_df = lookup(self.entries, tasks, "shard").withColumn(
            "task", F.explode(F.expr("sequence(0L, tasks - 1)"))
        )
        dimensions = self.dimensions

        def rerank(shard_queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank(shard_queries, entries.sort_by("cell"), dimensions, k)

        groups = [
            df.drop("tasks").groupBy("shard", "task") for df in (query_df, entry_df)
        ]
        neighbours = _rank_neighbours(
            groups[0].cogroup(groups[1]).applyInArrow(rerank, _FOUND), k
        )
        return neighbours.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).filter(F.size("embedding") == self.dimensions)

    def _probes(self, queries: DataFrame, budget: int) -> DataFrame:
        """Return one row per query and probed shard, listing the ``cells`` to probe in that shard."""
        quantiser_bc = queries.sparkSession.sparkContext.broadcast(self.quantiser)
        dimensions = self.dimensions
        shard_entries = self.shard_entries

        def build_probes(batch: pa.RecordBatch) -> Columns:
            offsets = arrays.lengths_to_offsets(quantiser_bc.value.sizes)
            row_indices = []
            shard_ids = []
            cell_lists = []
            for row, vector in enumerate(_to_matrix(batch["embedding"], dimensions)):
                cells = _select_cells_within_budget(
                    quantiser_bc.value.traverse(vector), budget
                )
                first_shard = offsets[cells] // shard_entries
                shards_per_cell = (
                    (offsets[cells + 1] - 1) // shard_entries - first_shard + 1
                )
                shards = arrays.concat_ranges(first_shard, shards_per_cell)
                unique_shards, counts = np.unique(shards, return_counts=True)
                row_indices.append(np.full(len(unique_shards), row))
                shard_ids.append(unique_shards)
                cell_lists.append(
                    arrays.to_list_array(
                        np.repeat(cells, shards_per_cell)[np.argsort(shards)],
                        arrays.lengths_to_offsets(counts),
                    )
                )
            return [
                *batch.take(np.concatenate(row_indices)).columns,
                np.concatenate(shard_ids),
                pa.concat_arrays(cell_lists),
            ]

        schema = (
            "query_id bigint, query array<double>, shard bigint, cells array<bigint>"
        )
        # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
        # The queries are already partitioned by id, so repartitioning on the id itself would be optimised away.
        repartitioned = self._fitting(queries).repartition(
            _get_shuffle_partitions(queries), F.xxhash64("vec_id")
        )
        return map_slices(repartitioned, build_probes, schema, slice_bytes=32 << 10)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_valid = F.forall(embedding, lambda x: F.abs(x) < math.inf) & F.exists(
        embedding, lambda x: x != 0
    )
    valid_df = vectors.filter(F.isnotnull("vec_id") & is_valid)
    return valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(embedding).alias("embedding")
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), dimensions)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [
            (block @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
            for block in blocks
        ]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, stopping when at most 2% of points change cluster."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :n_centroids
    ]
    previous_labels, labels = -1, _nearest_centroids(points, centroids)
    while np.mean(labels != previous_labels) > 0.02:
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coordinate, len(centroids)) for coordinate in points.T]
        )
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
        previous_labels, labels = labels, _nearest_centroids(points, centroids)
    return centroids


def _select_cells_within_budget(
    traversal: Iterator[tuple[int, int]], budget: int
) -> np.ndarray:
    cells = []
    for cell, entries_seen in traversal:
        if entries_seen >= budget:
            break
        cells.append(cell)
    return np.array(cells, np.int64)


def _rerank(queries: pa.Table, entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Score each cell of a shard against the queries that probe it. ``entries`` must be sorted by cell."""
    candidates = _to_matrix(entries["embedding"], dimensions)
    cells = entries["cell"].to_numpy()
    results = []
    for start in range(0, max(len(queries), 1), _BLOCK_QUERIES):
        block = queries.slice(start, _BLOCK_QUERIES)
        vectors = _to_matrix(block["query"], dimensions)
        cell_lists = block["cells"].combine_chunks()
        probed_cells = cell_lists.flatten().to_numpy()
        query_idx = arrays.parent_indices(cell_lists.value_lengths().to_numpy())
        unique_cells, counts = np.unique(probed_cells, return_counts=True)
        scores = np.full((len(block), len(entries)), -np.inf)
        for cell, rows in zip(
            unique_cells,
            np.split(query_idx[np.argsort(probed_cells)], np.cumsum(counts)),
        ):
            cell_slice = slice(*np.searchsorted(cells, [cell, cell + 1]))
            scores[rows, cell_slice] = vectors[rows] @ candidates[cell_slice].T
        results.append(
            _select_top_k(
                block["query_id"].to_numpy(), vectors, entries, candidates, scores, k
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "cell", "score"],
    )


def _select_top_k(
    query_ids: np.ndarray,
    vectors: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    candidates: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return the ``k`` highest-scoring entries for each query.

    Matrix multiplication can round the scores of identical vectors differently. Candidates near or above the
    top-k cutoff are therefore rescored with a fixed summation order, which makes ties exact.
    """
    vec_ids = entries["vec_id"].to_numpy()
    max_abs = np.abs(candidates).max(initial=0)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_id, vector, approx in zip(query_ids, vectors, scores):
        idx = np.flatnonzero((approx > -np.inf) & (vec_ids != query_id))
        if len(idx) > k:
            idx = idx[
                approx[idx]
                >= np.partition(approx[idx], -k)[-k]
                - 1e-12 * max_abs * np.abs(vector).sum()
            ]
        exact = np.cumsum(candidates[idx] * vector, axis=1)[:, -1]
        top_k = np.lexsort((vec_ids[idx], -exact))[:k]
        results.append((np.full(len(top_k), query_id), idx[top_k], exact[top_k]))
    result_query_ids, entry_idx, result_scores = map(np.concatenate, zip(*results))
    return [
        result_query_ids,
        vec_ids[entry_idx],
        entries["cell"].to_numpy()[entry_idx],
        result_scores,
    ]


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, "query_id", k, F.desc("score"), "vec_id")
