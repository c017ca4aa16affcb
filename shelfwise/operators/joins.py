"""Skew-aware joins of a large DataFrame to a lookup table, where one join key may account for most rows.

The lookup table is broadcast only if its size is within the session's broadcast threshold. Otherwise
both sides are shuffled, and hot keys are salted to distribute their rows across tasks.
Adaptive query execution (AQE) is not enough: it does not split a skewed join on top of an aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shelfwise import storage

MAX_SALTS = 1024
_SALT = "_salt"

# Inputs above this size are sampled to detect hot keys. Sampling affects only the salting, never the result.
_SAMPLE_ABOVE_BYTES = 8 * 1024 * 1024
_SAMPLE_FRACTION = 0.01

# Maximum number of 64-bit words in a bitmap filter, which also caps the row count of its broadcast.
_SIEVE_WORDS = 1 << 21

# Maximum number of keys to broadcast from a long-tailed table. Additional keys would match few rows each.
_MOST_COMMON_KEYS = 1 << 17


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware ``rows.join(table, on, how)``. Supports inner, left, left semi and left anti joins.

    ``table`` should have few rows per key. If it is too large to broadcast, hot keys are first detected in ``rows``,
    or in ``like``, a proxy with a similar key distribution that is cheaper to scan.
    """
    table = _materialize_if_large(table)
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)
    return salted_join(rows, table, on, how, like)


def lookup_long_tail(
    rows: DataFrame, table: DataFrame, on: str, uses: str
) -> DataFrame:
    """Run an inner :func:`lookup` on long-tailed keys such as terms, where a few keys cover nearly all rows.

    ``table`` has one row per key, with its frequency in the ``uses`` column. Frequent keys are broadcast, so their
    rows keep their partitioning and order. Only the rest are shuffled. ``rows`` should be materialized.
    """
    table = _materialize_if_large(table)
    frequent_keys = commonest(table, uses)
    if frequent_keys is None:
        return salted_join(rows, table, on)
    joined = rows.join(F.broadcast(frequent_keys), on)
    if frequent_keys is table:
        return joined
    rare_rows, rare_keys = (
        side.join(F.broadcast(frequent_keys.select(on)), on, "left_anti")
        for side in (rows, table)
    )
    return joined.unionByName(
        salted_join(rare_rows, table.hint("merge"), on, like=rare_keys, uses=uses)
    )


def commonest(table: DataFrame, uses: str) -> DataFrame | None:
    """Return a materialized table's top rows by ``uses`` that fit in a broadcast, or None if broadcasts are disabled."""
    threshold = storage.get_broadcast_threshold(table.sparkSession)
    if threshold < 0:
        return None
    num_keys = table.count()
    capacity = min(
        num_keys * threshold // max(storage.estimate_size_bytes(table), 1),
        _MOST_COMMON_KEYS,
    )
    if num_keys <= capacity:
        return table
    # The histogram is small: frequencies that sum to n have fewer than sqrt(2n) distinct values.
    for frequency, key_count in (
        table.groupBy(uses).count().orderBy(F.desc(uses)).take(capacity + 1)
    ):
        capacity -= key_count
        if capacity < 0:
            return table.filter(F.col(uses) > frequency)
    return table


def lookup_unique(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup` without salting, for rows whose join keys are unique."""
    table = _materialize_if_large(table)
    return rows.join(F.broadcast(table) if _fits_broadcast(table) else table, on, how)


def lookup_sparse(
    rows: DataFrame, table: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup_unique` for wide rows with a low match rate, shuffling only candidate matches.

    Column order is preserved. A left or anti join scans ``rows`` twice.
    """
    table = _materialize_if_large(table)
    columns = ["`{}`".format(name.replace("`", "``")) for name in rows.columns]
    columns += [
        name for name in table.columns if name not in on and how in ("inner", "left")
    ]
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how).select(columns)
    joined = (
        _filter_by_key_bitmap(rows, table, on, "left_semi")
        .join(table, on, how)
        .select(columns)
    )
    if how in ("left", "left_anti"):
        return joined.unionByName(
            _filter_by_key_bitmap(rows, table, on, "left_anti"),
            allowMissingColumns=True,
        )
    return joined


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a much larger table to ``keys`` with a null-safe semi join, without shuffling the full table."""
    key = F.struct(*keys.columns).alias("_key")
    keyed = rows.select("*", key)
    distinct_keys = _materialize_if_large(keys.select(key).distinct())
    if not _fits_broadcast(distinct_keys):
        keyed = storage.materialize(
            _filter_by_key_bitmap(keyed, distinct_keys, ["_key"], "left_semi")
        )
    return lookup(keyed, distinct_keys, "_key", "left_semi").drop("_key")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    like: DataFrame | None = None,
    uses: str | None = None,
) -> DataFrame:
    """Run a salted :func:`lookup` against a table known to be large. ``like`` may have a subset of the key columns.

    If key counts are precomputed, ``like`` may have one row per key, with its count in the ``uses`` column.
    """
    salter = _HotKeySalter(
        rows if like is None else like, [on] if isinstance(on, str) else on, uses
    )
    return salter.join(salter.spread(rows), table, how)


def salted_join_distinct(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Run a left :func:`salted_join` to a wide table with duplicate rows, deduplicating it in the same shuffle."""
    salter = _HotKeySalter(rows, [on])
    return (
        salter.spread(rows)
        .join(salter.copies(table).dropDuplicates([on, _SALT]), [on, _SALT], "left")
        .drop(_SALT)
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: str, largest: DataFrame, times: int = 1
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner :func:`lookup` function for joining the same rows to a different table in each iteration.

    The tables' combined size may be up to ``times`` the size of ``largest``. Every broadcast passes through the
    driver, so they are broadcast only if their combined size fits the threshold. The size is checked once, and the
    rows are shuffled at most once. Results must be materialized before the context exits.
    """
    if _fits_broadcast(_materialize_if_large(largest), times):
        yield lambda table: rows.join(F.broadcast(table), on)
        return
    salter = _HotKeySalter(rows, [on])
    partitioned = (
        salter.spread(rows)
        .repartition(on, _SALT)
        .sortWithinPartitions(on, _SALT)
        .persist()
    )
    try:
        # Populate the cache first: later plans can only reuse its partitioning and ordering once it exists.
        partitioned.count()
        yield lambda table: salter.join(partitioned, table.hint("merge"), "inner")
    finally:
        partitioned.unpersist()


def many_to_many_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join with skew on either side: broadcast ``right`` if it is small, otherwise use :func:`tiled_join`."""
    right = _materialize_if_large(right)
    return (
        left.join(F.broadcast(right), on)
        if _fits_broadcast(right)
        else tiled_join(left, right, on)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_side: int = 256
) -> DataFrame:
    """Run a fragment-and-replicate inner join for keys with many rows on both sides. Each side is scanned twice.

    Each key's cross product is split into tiles of about ``tile_side`` rows per side (larger for the hottest keys),
    which are distributed across tasks. This balances the work but does not reduce it; pruning is up to the caller.
    """

    def count_buckets(side_filter: Column) -> Column:
        return F.least(F.ceil(F.count_if(side_filter) / tile_side), F.lit(MAX_SALTS))

    tagged_keys = left.select(on, F.lit(True).alias("is_left")).union(
        right.select(on, F.lit(False))
    )
    grid_sizes = tagged_keys.groupBy(on).agg(
        count_buckets(F.col("is_left")).alias("_rows"),
        count_buckets(~F.col("is_left")).alias("_columns"),
    )
    grid_sizes = _materialize_if_large(
        grid_sizes.filter((F.col("_rows") > 0) & (F.col("_columns") > 0))
    )
    tile_keys = [on, "_row", "_column"]

    def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        tiled = lookup(rows, grid_sizes, on).select(
            *rows.columns,
            _deterministic_salt(rows, F.col(f"{salt_col}s")).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        )
        # An explicit partition count stops AQE from coalescing partitions that are small only before the join.
        return tiled.repartition(_get_shuffle_partitions(rows), *tile_keys)

    return (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row"), tile_keys)
        .drop("_row", "_column")
    )


def _filter_by_key_bitmap(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Semi or anti join against a bitmap of the table's key hashes. False positives increase as the bitmap fills."""
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(table.schema[key].dataType) for key in keys)
    )
    word = F.pmod(F.shiftright(key_hash, 6), _SIEVE_WORDS)
    bit = F.pmod(key_hash, 64).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.expr("1L"), bit))
    bitmap = F.broadcast(table.groupBy(word.alias("_word")).agg(bits.alias("_bits")))
    return rows.join(
        bitmap, (word == bitmap["_word"]) & (F.getbit(bitmap["_bits"], bit) == 1), how
    )


def _deterministic_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)`` per row. It is independent of row order, so task retries reproduce it."""
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), num_salts)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(table: DataFrame, times: int = 1) -> bool:
    return times * storage.estimate_size_bytes(
        table
    ) <= storage.get_broadcast_threshold(table.sparkSession)


def _materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a table that looks too large to broadcast, as size estimates after aggregates and joins are inflated."""
    can_skip = (
        _fits_broadcast(table)
        or storage.is_materialized(table)
        or storage.get_broadcast_threshold(table.sparkSession) < 0
    )
    return table if can_skip else storage.materialize(table)


class _HotKeySalter:
    """Salts the ``n`` most frequent keys into ``n`` buckets each. No other key can hold more than ``1/n`` of the rows."""

    def __init__(self, rows: DataFrame, keys: list[str], uses: str | None = None):
        self._keys = keys
        self._salts = min(4 * _get_shuffle_partitions(rows), MAX_SALTS)
        # Both sides must hash a key as the same type.
        key_hash = F.xxhash64(
            *(
                F.col(key).try_cast(rows.schema[key].dataType)
                for key in keys
                if key in rows.columns
            )
        )
        if uses:
            fraction = 1.0
            counts = rows.select(key_hash.alias("key_hash"), F.col(uses).alias("count"))
        else:
            fraction = (
                _SAMPLE_FRACTION
                if storage.estimate_size_bytes(rows) > _SAMPLE_ABOVE_BYTES
                else 1.0
            )
            counts = (
                rows.sample(fraction, seed=0)
                .groupBy(key_hash.alias("key_hash"))
                .count()
            )
        candidates = counts.filter(F.col("count") > max(self._salts * fraction, 1))
        hot_keys = candidates.orderBy(F.desc("count")).take(self._salts)
        # With an empty list the salt would be constant-folded, and rows partitioned by it would be shuffled again.
        self._is_hot: Column = key_hash.isin([row.key_hash for row in hot_keys] or [0])

    def spread(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _SALT,
            F.when(
                self._is_hot, _deterministic_salt(rows, F.lit(self._salts))
            ).otherwise(0),
        )

    def copies(self, table: DataFrame) -> DataFrame:
        max_salt = F.when(self._is_hot, self._salts - 1).otherwise(0)
        return table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(self, salted_rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        return salted_rows.join(self.copies(table), [*self._keys, _SALT], how).drop(
            _SALT
        )
