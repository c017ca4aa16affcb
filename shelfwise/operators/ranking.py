"""Top-k, prefix sums, ranks and medians, computed without moving a whole group into a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.joins import lookup
from shelfwise.storage import materialize


def descending_score_key(score: Column | str, decimals: int = 9) -> Column:
    """Return an ascending sort key that puts high scores first, rounded so floating-point noise cannot break a tie."""
    return -F.rint((F.col(score) if isinstance(score, str) else score) * 10.0**decimals)


def top_rows(df: DataFrame, k: int, *sort_keys: Column | str) -> DataFrame:
    """Return the first ``k`` rows by ascending ``sort_keys``, with a 1-based ``place``. Each task emits up to ``k`` rows."""
    entry = F.struct(
        F.struct(*sort_keys).alias("key"), F.struct(*df.columns).alias("row")
    )
    ordered = (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return ordered.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("place"), "col.row.*"
    )


def top_per_group(
    df: DataFrame, group_cols: str | list[str], k: int, *sort_keys: Column | str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``place``.

    Spark also applies the limit before the shuffle (for ``k`` up to 1,000 by default), so a skewed group
    shuffles at most ``k`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(group_cols).orderBy(*sort_keys))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def prefilter_top_k(
    df: DataFrame, group_col: str, k: int, *sort_keys: Column | str
) -> DataFrame:
    """Drop rows that cannot be in their group's first ``k`` by ascending ``sort_keys``. Group and keys must be non-null.

    :func:`top_per_group` sorts a whole partition before applying its limit, and spills if it is large. This holds
    one Arrow batch at a time, and keeps little more than ``k`` rows of a group whose rows are contiguous.
    """
    columns = df.columns
    key_names = [f"_key{i}" for i in range(len(sort_keys))]

    def take_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = pc.dictionary_encode(batch[group_col]).indices
            key_batch = batch.select(key_names).add_column(0, "group", group_ids)
            sorted_indices = pc.sort_indices(
                key_batch, [(name, "ascending") for name in key_batch.column_names]
            )
            group_sizes = np.bincount(group_ids.to_numpy())
            ranks = np.arange(len(batch)) - np.repeat(
                np.cumsum(group_sizes) - group_sizes, group_sizes
            )
            yield batch.select(columns).take(sorted_indices.filter(ranks < k))

    return (
        df.select("*", *sort_keys)
        .toDF(*columns, *key_names)
        .mapInArrow(take_top_k_per_batch, df.schema)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add ``before``: the count, or total ``weight``, of preceding rows in the group. ``sort_keys`` must have no ties.

    A window over the group would sort it in a single task. Instead, rows are range-partitioned evenly, each
    partition is summed independently, and a group that spans partitions is offset by its total from earlier ones.
    """
    partitioned = materialize(
        df.withColumn("_weight", F.lit(1) if weight is None else weight)
        .repartitionByRange(*group_cols, *sort_keys)
        .withColumns(
            {
                "_group": F.struct(F.lit(0), *group_cols),
                "_range": F.spark_partition_id(),
            }
        )
    )

    # Each window has one row per range partition. Only one group can cross each partition boundary, so the
    # broadcast has fewer rows than there are shuffle partitions.
    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group",
            "_range",
            F.sum("_weight").over(preceding_ranges).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )

    preceding_rows = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.coalesce("_carried", F.lit(0)) + F.coalesce(
        F.sum("_weight").over(preceding_rows), F.lit(0)
    )
    return partitioned.join(F.broadcast(offsets), ["_group", "_range"], "left").select(
        *df.columns, prefix_sum.alias("before")
    )


def value_positions(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row ``count`` per group and non-null value, with the number of rows with a smaller value in ``before``."""
    counts = df.dropna(subset=[value_col]).groupBy(*group_cols, value_col).count()
    return with_exclusive_prefix_sum(counts, [value_col], group_cols, F.col("count"))


def with_average_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add a 1-based ascending ``<column>_rank`` for each numeric column. Tied values get their average rank."""
    positions = value_positions(
        df.unpivot([], columns, "variable", "value"), "value", ["variable"]
    )
    ranks = materialize(
        positions.withColumn("rank", F.col("before") + (F.col("count") + 1) / 2)
    )
    ranked = df
    for column in columns:
        column_ranks = (
            ranks.filter(F.col("variable") == column)
            .select("value", "rank")
            .toDF(column, f"{column}_rank")
        )
        ranked = lookup(ranked, column_ranks, column, "left", like=df)
    return ranked


def exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group, averaging the two middle values when the count is even."""
    group_sizes = df.groupBy(group_col).agg(F.count(value_col).alias("size"))
    spans_midpoint = F.col("size").between(
        2 * F.col("before"), 2 * (F.col("before") + F.col("count"))
    )
    middle_values = lookup(
        value_positions(df, value_col, [group_col]), group_sizes, group_col
    ).filter(spans_midpoint)
    return middle_values.groupBy(group_col).agg(F.avg(value_col).alias("median"))
