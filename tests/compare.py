"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "bigint[]": "array<bigint>",
    "varchar[]": "array<string>",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting structs to dicts and maps to lists of pairs."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        relation = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in relation.types
        ]
        return list(zip(relation.columns, types)), relation.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not misalign rows."""
    exact_key = repr([value for value in row if not isinstance(value, float)])
    return exact_key, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
