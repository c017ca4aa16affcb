"""Count tokens per document in unindexed flat token files by scanning for the end-of-document token id.

Files are split into blocks that tasks read by offset, so a single large file is read in parallel. Each block
returns only its separator offsets. A distributed prefix sum over the per-block counts then numbers the documents
and links each block to the one containing the preceding separator, however many blocks lie between them.

Consecutive separators produce an empty document. Tokens after a file's last separator form a document that is not
``terminated``; documents never span files. Trailing bytes after the last complete token are ignored. Empty files,
rows with a null path or length, and an empty listing produce no documents. Duplicate paths are read once.
"""

from __future__ import annotations

import re
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import arrays
from shelfwise.llm.batches import Columns, map_slices
from shelfwise.operators.joins import lookup_unique
from shelfwise.operators.ranking import with_exclusive_prefix_sum
from shelfwise.storage import materialize


def document_lengths(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 20
) -> DataFrame:
    """Return one row per document with ``path``, ``document_no``, ``start``, ``n_tokens`` and ``terminated``.

    ``files`` must have ``path`` and ``length`` (in bytes), as returned by :func:`shelfwise.storage.list_files`.
    ``dtype`` is the NumPy dtype of a token. ``document_no`` and ``start`` are zero-based within each file, and
    ``n_tokens`` excludes the separator.
    """
    blocks = materialize(
        _find_document_ends(files, separator, np.dtype(dtype), block_tokens)
    )
    numbered = materialize(
        with_exclusive_prefix_sum(
            blocks.drop("ends"), ["block"], ["path"], F.col("documents")
        )
    )
    predecessors = numbered.select(
        "path", (F.col("before") + F.col("documents")).alias("before"), "last_end"
    )
    block_offsets = numbered.select("path", "block", "before").join(
        predecessors, ["path", "before"], "left"
    )

    previous_ends = F.concat(
        F.array(F.coalesce("last_end", F.lit(-1))),
        F.slice("ends", 1, F.size("ends") - 1),
    )
    bounds = F.arrays_zip(
        F.transform(previous_ends, lambda end: end + 1).alias("start"),
        F.col("ends").alias("end"),
    )
    return (
        lookup_unique(blocks.drop("last_end"), block_offsets, ["path", "block"])
        .select("path", "before", "file_tokens", F.posexplode(bounds))
        .select(
            "path",
            (F.col("before") + F.col("pos")).alias("document_no"),
            "col.start",
            (F.col("col.end") - F.col("col.start")).alias("n_tokens"),
            (F.col("col.end") < F.col("file_tokens")).alias("terminated"),
        )
    )


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark location (shared mount, HDFS or object store) to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))


def _find_document_ends(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return the document ``ends`` for each block that has any. An unterminated document ends at end of file."""
    file_sizes = (
        files.filter(F.isnotnull("path") & (F.col("length") >= dtype.itemsize))
        .groupBy("path")
        .agg(F.expr(f"max(length) div {dtype.itemsize}").alias("file_tokens"))
    )
    blocks = file_sizes.withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))),
    )

    def scan_block(path: str, file_tokens: int, block: int) -> np.ndarray:
        file_system, file_path = resolve_file_system(path)
        count = min(block_tokens, file_tokens - block)
        with file_system.open_input_file(file_path) as file:
            tokens = np.frombuffer(
                file.read_at(count * dtype.itemsize, block * dtype.itemsize),
                dtype,
                count,
            )
        ends = block + np.flatnonzero(tokens == separator)
        return (
            np.append(ends, file_tokens)
            if block + count == file_tokens and tokens[-1] != separator
            else ends
        )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        ends = [scan_block(**row) for row in batch.to_pylist()]
        return [
            *batch.columns,
            arrays.to_list_array(
                np.concatenate(ends), arrays.lengths_to_offsets(list(map(len, ends)))
            ),
        ]

    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "path string, file_tokens bigint, block bigint, ends array<bigint>"
    scanned = map_slices(
        blocks.repartition(num_partitions, "path", "block"),
        scan_batch,
        schema,
        slice_bytes=0,
    )
    return scanned.withColumns(
        {"documents": F.size("ends"), "last_end": F.array_max("ends")}
    ).filter("documents > 0")
