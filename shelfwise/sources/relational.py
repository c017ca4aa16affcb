"""Bulk loads into a relational database over JDBC.

Each task commits independently, so a load can fail partway and a retried task can insert duplicates. Rows are
therefore written to a staging table, which replaces the target table only after its row count is validated.
The swap is atomic: one transaction, or one ``RENAME TABLE`` on MySQL and MariaDB, which auto-commit DDL.
Other databases that auto-commit DDL have no safe swap, so replacing a table on them raises an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import storage

URL_SETTING = "spark.shelfwise.jdbc.url"
EMBEDDED_URL = "jdbc:derby:memory:shelfwise;create=true"
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database with its connection settings and concurrent connection limit."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.shelfwise.jdbc.url``.

        If it is unset, a local session falls back to the embedded Derby database bundled with Spark.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not storage.is_local(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach."
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, EMBEDDED_URL)

    def publish(self, table: str, df: DataFrame, partition_col: str) -> DataFrame:
        """Overwrite ``table`` with ``df`` and read it back, evenly range-partitioned on an integer column."""
        fractions = [i / self.connections for i in range(1, self.connections + 1)]
        materialized_df, quantiles = storage.materialize_with_metric(
            df, F.percentile_approx(partition_col, fractions, 1000)
        )
        self.replace_table(table, materialized_df)
        return self.read_table(table, partition_col, list(quantiles or [])[:-1])

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``. Materialize ``df`` first, as it is evaluated more than once."""
        staging = f"{_validate_identifier(table)}_staging"
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer = df.write.options(numPartitions=self.connections, batchsize=5000)
            writer.jdbc(
                self.url, staging, mode="overwrite", properties=dict(self.properties)
            )
            with self._transaction() as connection:
                if _count_rows(connection, staging) == expected_count:
                    self.swap(connection, staging, table)
                    return
        raise RuntimeError(
            f"No load left exactly {expected_count} rows in {staging}; {table} is unchanged."
        )

    def read_table(
        self, table: str, partition_col: str, split_points: Sequence[int]
    ) -> DataFrame:
        """Read a table in parallel, one task per range of an integer column."""
        with self._transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        column = f"{quote}{_validate_identifier(partition_col)}{quote}"
        bounds = sorted(set(split_points))
        predicates = None
        if bounds:
            predicates = [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                *(
                    f"{column} >= {low} AND {column} < {high}"
                    for low, high in pairwise(bounds)
                ),
                f"{column} >= {bounds[-1]}",
            ]
        return self.spark.read.jdbc(
            self.url,
            _validate_identifier(table),
            predicates=predicates,
            properties=dict(self.properties),
        )

    def swap(self, connection: Any, staging: str, table: str) -> None:
        """Atomically replace ``table`` with ``staging``. A failure leaves either the old or the new table in place."""
        execute = connection.createStatement().executeUpdate
        dialect = self.url.split(":")[1]
        if _table_exists(connection, table):
            if dialect in ("mysql", "mariadb"):
                # Swap the names so a failure can only leave the staging table behind, which the next load overwrites.
                execute(
                    f"RENAME TABLE {table} TO {staging}_old, {staging} TO {table}, {staging}_old TO {staging}"
                )
                execute(f"DROP TABLE {staging}")
                return
            if connection.getMetaData().dataDefinitionCausesTransactionCommit():
                raise RuntimeError(
                    f"{dialect} cannot replace {table} in one step; the new rows are in {staging}."
                )
            execute(f"DROP TABLE {table}")
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if dialect == "derby"
            else "ALTER TABLE {} RENAME TO {}"
        )
        execute(rename_sql.format(staging, table))

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a plain SQL name: {name!r}")
    return name


def _count_rows(connection: Any, table: str) -> int:
    result = connection.createStatement().executeQuery(f"SELECT COUNT(*) FROM {table}")
    result.next()
    count = result.getLong(1)
    result.close()
    return count


def _table_exists(connection: Any, table: str) -> bool:
    metadata = connection.getMetaData()
    tables = metadata.getTables(
        connection.getCatalog(), connection.getSchema(), "%", None
    )
    found = False
    while not found and tables.next():
        found = tables.getString("TABLE_NAME").lower() == table.lower()
    tables.close()
    return found
