"""A directory of named Parquet tables with atomic multi-table commits.

An interrupted in-place write would leave a table partially replaced. Instead, every write goes to a new
folder, and each commit adds a small manifest listing the folders that make up each table::

    <path>/reviews/000003-5f1c09ab/part-....parquet
    <path>/_commits/000003.json

This module never overwrites or deletes data, so readers of earlier commits keep working. Folders that
:meth:`Warehouse.live_folders` no longer lists are left to the storage retention policy. A warehouse
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise import storage
from shelfwise.operators.joins import lookup, lookup_unique, filter_by_keys

# Number of same-generation upsert folders compacted into one of the next, so a row is rewritten O(log n) times.
MERGED_FOLDERS = 4


class Warehouse:
    """A snapshot of the tables at ``path`` as of construction, plus any commits made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.version = self._newest_version()
        manifest = (
            json.loads(storage.read_text(spark, self._commit_file(self.version)))
            if self.version
            else {}
        )
        self.last_batch_id: int = manifest.get("last_batch_id", -1)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._committing = False

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read_matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df``, which has some or all key columns. Only matching rows are shuffled."""
        parts = self._parts(name)
        metadata = self._tables[name]
        if len(parts) == 1:
            return filter_by_keys(parts[0], keys_df)
        return _get_latest_rows(
            filter_by_keys(_union_parts(parts), keys_df), metadata["key"]
        ).filter(~F.expr(metadata["removed_when"]))

    def read(self, name: str) -> DataFrame:
        """Read a table, applying any upserts and deletes to its base data."""
        base_df, *upserts = self._parts(name)
        if not upserts:
            return base_df
        key_cols = self._tables[name]["key"]
        removed_when = self._tables[name]["removed_when"]
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = F.struct(*key_cols).alias("_key")
        changed_keys = reduce(DataFrame.union, upserts).select(join_key)
        join_fn, changed_keys = (
            (lookup_unique, changed_keys)
            if self._tables[name].get("unique")
            else (lookup, changed_keys.distinct())
        )
        unchanged_df = join_fn(
            base_df.select("*", join_key), changed_keys, "_key", "left_anti"
        ).drop("_key")
        latest_df = (
            upserts[0]
            if len(upserts) == 1
            else _get_latest_rows(_union_parts(upserts), key_cols)
        )
        return unchanged_df.unionByName(latest_df.filter(~F.expr(removed_when)))

    def folder(self, name: str) -> str:
        """Return the path of an export, a model or a table stored in a single folder."""
        base_folder, *upsert_folders = self._tables[name]["folders"]
        if upsert_folders:
            raise ValueError(f"Table {name} spans several folders; compact it first.")
        return f"{self.path}/{base_folder}"

    def live_folders(self) -> list[str]:
        """Return all folders referenced by this version."""
        return [
            f"{self.path}/{folder}"
            for metadata in self._tables.values()
            for folder in metadata["folders"]
        ]

    @contextmanager
    def commit(self, batch_id: int | None = None) -> Iterator[Warehouse]:
        """Commit all writes in the block atomically. If the block fails, other readers see none of them.

        Streaming queries pass ``batch_id`` so they can recover it from ``last_batch_id`` after a restart.
        """
        previous_tables, self._committing = dict(self._tables), True
        last_batch_id = self.last_batch_id if batch_id is None else batch_id
        try:
            yield self
            manifest_json = json.dumps(
                {"last_batch_id": last_batch_id, "tables": self._tables}
            )
            storage.create_text(
                self.spark, self._commit_file(self.version + 1), manifest_json
            )
        except BaseException:
            self._tables = previous_tables
            raise
        finally:
            self._committing = False
        self.version, self.last_batch_id = self.version + 1, last_batch_id

    def new_folder(self, name: str) -> str:
        """Point ``name`` at a new path and return it, for output that is not a Parquet table."""
        folder = self._unused_folder(name)
        self._tables[name] = {"folders": [folder]}
        return f"{self.path}/{folder}"

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        folder = self._write(name, df, partition_by)
        self._tables[name] = {"folders": [folder], "schema": df.schema.jsonValue()}
        return self.read(name)

    def split(
        self,
        df: DataFrame,
        partition_col: str,
        tables: Mapping[str, tuple[str, Sequence[str]]],
    ) -> DataFrame:
        """Write several tables in one pass and return all rows read back from storage.

        ``tables`` maps values of ``partition_col`` to the name and columns of the table to replace.
        """
        folder = self._write(
            "-".join(name for name, _ in tables.values()), df, [partition_col]
        )
        for value, (name, columns) in tables.items():
            partition_folder = f"{folder}/{partition_col}={value}"
            storage.make_folder(self.spark, f"{self.path}/{partition_folder}")
            self._tables[name] = {
                "folders": [partition_folder],
                "schema": df.select(*columns).schema.jsonValue(),
            }
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        removed_when: str = "false",
        unique: bool = True,
    ) -> DataFrame:
        """Upsert ``df``, replacing all rows with the same key, and return the written rows read back from storage.

        A row matching the SQL predicate ``removed_when`` is a tombstone that deletes its key from an existing table.
        Only ``df`` is written, so the cost scales with the size of the change rather than the size of the table.
        Pass ``unique=False`` if a key can have several rows, so that reads handle skewed keys.
        """
        if name not in self:
            return self.replace(name, df)
        if self._tables[name].get("key", list(key_cols)) != list(key_cols):
            # Compact first, because earlier upserts are only valid under the key they were written with.
            self.replace(name, self.read(name))
        metadata = self._tables[name]
        folders = metadata["folders"]
        generations = metadata.get("generations", [0] * (len(folders) - 1))
        while (
            generations
            and generations[-MERGED_FOLDERS:] == generations[-1:] * MERGED_FOLDERS
        ):
            compacted_folder = self._write(
                name,
                _get_latest_rows(
                    _union_parts(self._parts(name, folders[-MERGED_FOLDERS:])), key_cols
                ),
            )
            folders = [*folders[:-MERGED_FOLDERS], compacted_folder]
            generations = [*generations[:-MERGED_FOLDERS], generations[-1] + 1]
        layout = {
            "folders": [*folders, self._write(name, df)],
            "generations": [*generations, 0],
        }
        self._tables[name] = {
            **metadata,
            **layout,
            "key": list(key_cols),
            "removed_when": removed_when,
            "unique": unique,
        }
        return self._parts(name, layout["folders"][-1:])[0]

    def compact(self, name: str) -> None:
        """Rewrite a table and its upserts into a single folder."""
        with self.commit():
            self.replace(name, self.read(name))

    def _parts(self, name: str, folders: Sequence[str] = ()) -> list[DataFrame]:
        if name not in self:
            raise KeyError(f"No table {name} has been published to {self.path}.")
        metadata = self._tables[name]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return [
            reader.parquet(f"{self.path}/{folder}")
            for folder in folders or metadata["folders"]
        ]

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = self._unused_folder(name)
        df.write.parquet(f"{self.path}/{folder}", partitionBy=list(partition_by))
        return folder

    def _unused_folder(self, name: str) -> str:
        if not self._committing:
            raise RuntimeError(
                "Write to a warehouse inside `with warehouse.commit():`."
            )
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:06d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        version, step = 0, 1
        while step:
            if storage.exists(self.spark, self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _union_parts(parts: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.withColumn("_part", F.lit(index)) for index, df in enumerate(parts)),
    )


def _get_latest_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest part that contains that key."""
    recency_rank = F.rank().over(Window.partitionBy(*key_cols).orderBy(F.desc("_part")))
    return df.withColumn("_part", recency_rank).filter("_part = 1").drop("_part")
