"""Helpers for applying NumPy code to text columns in cache-sized slices, keeping task memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm import arrays
from shelfwise.llm.expressions import sanitize_text
from shelfwise.session import session_settings, distribute_package

SLICE_BYTES = 1 << 20

# Fixed per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 512

Columns = Sequence[pa.Array | np.ndarray | list]


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_fn: Callable[[pa.RecordBatch], pa.Array] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each slice of rows. If row sizes vary widely, pass ``size_fn`` to give them in bytes."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_sizes = (
                size_fn(batch)
                if size_fn
                else np.full(len(batch), batch.nbytes // len(batch))
            )
            for row_slice in _iter_slices(row_sizes, slice_bytes):
                columns = zip(
                    transform(batch[row_slice]), arrow_schema.types, strict=True
                )
                yield pa.record_batch(
                    [_to_arrow_array(col, dtype) for col, dtype in columns],
                    schema=arrow_schema,
                )
            # Python workers are reused and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply :func:`sanitize_text` to the ``text`` column, then run :func:`map_slices`, sizing rows by text length."""
    sanitized_df = df.withColumn("text", sanitize_text())
    return map_slices(
        sanitized_df,
        transform,
        schema,
        lambda batch: pc.binary_length(batch["text"]),
        slice_bytes,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF whose input is first cleaned with :func:`sanitize_text`."""
    distribute_package(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [
                func(texts[rows])
                for rows in _iter_slices(pc.binary_length(texts), SLICE_BYTES)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    text_udf = F.arrow_udf(process_texts, return_type).asNondeterministic()
    return lambda text: text_udf(sanitize_text(text))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete each step's shuffle files once its result is stored, to limit disk usage."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _iter_slices(row_sizes: pa.Array | np.ndarray, slice_bytes: int) -> Iterator[slice]:
    return arrays.cut(np.asarray(row_sizes, np.int64) + _ROW_BYTES, slice_bytes)


def _to_arrow_array(
    column: pa.Array | np.ndarray | list, dtype: pa.DataType
) -> pa.Array:
    return (
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
    )
