"""Pairwise comparison of the sets in a group, split into tiles of bounded size regardless of the group size.

A set is *settled* if it is close enough to the group's pivot that its relation to every other settled set is known,
and *loose* otherwise. Only pairs with at least one loose set are compared, so a large group of near duplicates
takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_tiles(df: DataFrame, group_col: str, *columns: str) -> DataFrame:
    """Return one row per pair of blocks in a group, with a ``members`` array of ``set_id``, ``block`` and ``columns``.

    Input rows must include the ``settled`` flag and their group's block counts, ``loose_blocks`` and ``settled_blocks``.
    """
    id_hash = F.xxhash64("set_id")
    n_loose = F.col("loose_blocks")
    n_settled = F.col("settled_blocks")
    block = F.when(F.col("settled"), n_loose + F.pmod(id_hash, n_settled)).otherwise(
        F.pmod(id_hash, n_loose)
    )
    n_replicas = F.when(F.col("settled"), n_loose).otherwise(n_loose + n_settled)
    replicated = (
        df.filter(n_loose > 0)
        .select(
            group_col,
            "set_id",
            *columns,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)),
        )
        .withColumns(
            {"low": F.least("block", "col"), "high": F.greatest("block", "col")}
        )
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = F.collect_list(F.struct("set_id", "block", *columns)).alias("members")
    tile_keys = [group_col, "low", "high"]
    return (
        replicated.repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(members)
        .select("members")
    )


def iter_tile_slices(batch: pa.RecordBatch) -> Iterator[slice]:
    """Return one slice per tile into the batch's flattened ``members`` array."""
    offsets = batch["members"].offsets.to_numpy()
    offsets = (offsets - offsets[0]).tolist()
    return map(slice, offsets, offsets[1:])


def find_component_roots(
    set_ids: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest id in each set's connected component within a tile, skipping pairs already connected.

    ``is_linked(index, other_indices)`` returns a boolean mask of which ``other_indices`` are linked to ``index``.
    """
    roots = set_ids.copy()
    unvisited = np.argsort(set_ids)
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for index in component:
            if not len(unvisited):
                break
            is_neighbour = is_linked(index, unvisited)
            component.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
        roots[component] = set_ids[component[0]]
    return roots
