"""Partitioning and packing helpers that avoid shuffling one row per term.

Each shuffled row has about 20 bytes of overhead, several times the size of a term. Texts are therefore
repartitioned to a target size before tokenization, and vectors are shuffled as arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Target bytes of text per partition. Task memory scales with this value rather than with the corpus size.
PORTION_BYTES = 12 * 1024 * 1024
_LEAST_PORTION_BYTES = 128 * 1024


def estimate_num_partitions(spark: SparkSession, size: int | None) -> int:
    """Return a partition count for ``size`` bytes that keeps partitions small and uses the available cores."""
    parallelism = min(
        math.ceil((size or 0) / _LEAST_PORTION_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return max(math.ceil((size or 0) / PORTION_BYTES), parallelism, 1)


def repartition_reviews(reviews: DataFrame, size: int | None = None) -> DataFrame:
    """Return ``review_id`` and ``review_text``, partitioned so that grouping by review needs no further shuffle.

    Measuring the texts takes an extra scan, unless their ``size`` in bytes is given.
    """
    if size is None:
        size = reviews.agg(F.sum(F.octet_length("review_text"))).first()[0]
    return reviews.select("review_id", "review_text").repartition(
        estimate_num_partitions(reviews.sparkSession, size), "review_id"
    )


def aggregate_per_document(
    rows: DataFrame,
    doc_col: str,
    size: Column,
    agg_fn: Callable[[DataFrame], DataFrame],
    **totals: Column,
) -> DataFrame:
    """Apply ``agg_fn``, which groups by document and term, and sort the result by document within partitions.

    Most documents go to a single partition, so their terms are never shuffled. The few with a large total
    ``size`` in bytes are split across partitions, and their partial results are merged. ``rows`` is scanned up to
    three times, and rows with a null ``doc_col`` are dropped. ``totals`` are document-level aggregates over the
    result, added to each result row as extra columns.
    """
    spark = rows.sparkSession
    rows = rows.filter(F.col(doc_col).isNotNull())
    exceeds_limit = F.col("_size") > PORTION_BYTES / 4
    large_doc_ids, large_bytes, small_bytes = (
        rows.groupBy(doc_col)
        .agg(F.sum(size).alias("_size"))
        .agg(
            F.collect_list(F.when(exceeds_limit, F.col(doc_col))),
            F.sum(F.when(exceeds_limit, F.col("_size"))),
            F.sum(F.when(~exceeds_limit, F.col("_size"))),
        )
        .first()
    )
    is_large = F.col(doc_col).isin(large_doc_ids)
    small_docs = agg_fn(
        rows.filter(~is_large).repartition(
            estimate_num_partitions(spark, small_bytes), doc_col
        )
    )
    window_totals = (
        total.over(Window.partitionBy(doc_col)).alias(name)
        for name, total in totals.items()
    )
    small_docs = small_docs.select("*", *window_totals).sortWithinPartitions(doc_col)
    if not large_doc_ids:
        return small_docs
    large_docs = agg_fn(
        rows.filter(is_large).repartition(estimate_num_partitions(spark, large_bytes))
    )
    if totals:
        large_doc_totals = large_docs.groupBy(doc_col).agg(
            *(total.alias(name) for name, total in totals.items())
        )
        large_docs = large_docs.join(F.broadcast(large_doc_totals), doc_col)
    return small_docs.unionByName(large_docs.sortWithinPartitions(doc_col))


def pack_rows(rows: DataFrame, key: str) -> DataFrame:
    """Pack consecutive rows with the same non-null ``key`` into one row, collecting the other columns into arrays.

    Nothing is shuffled or sorted. Packing stops at Arrow batch boundaries, so a key may produce several rows.
    """
    value_cols = [name for name in rows.columns if name != key]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch[key]
            boundaries = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1])) + 1
            offsets = pa.array(np.r_[0, boundaries, len(batch)], pa.int32())
            arrays = [
                pa.ListArray.from_arrays(offsets, batch[name]) for name in value_cols
            ]
            yield pa.record_batch(
                [keys.take(offsets[:-1]), *arrays], [key, *value_cols]
            )

    dtypes = dict(rows.dtypes)
    schema = ", ".join(
        [
            f"`{key}` {dtypes[key]}",
            *(f"`{name}` array<{dtypes[name]}>" for name in value_cols),
        ]
    )
    return rows.mapInArrow(pack_batches, schema)


def unpack_rows(packed_rows: DataFrame, *array_cols: str) -> DataFrame:
    """Zip and explode ``array_cols`` into one row per element, repeating the other columns."""
    return packed_rows.select(
        *(name for name in packed_rows.columns if name not in array_cols),
        F.inline(F.arrays_zip(*array_cols)),
    )
