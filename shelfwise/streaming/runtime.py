"""Shared streaming utilities: table replay, deduplication and fault-tolerant sinks.

No query here uses a watermark. Reviews can arrive months late and must still be counted, so state is never evicted.
Because state may outgrow the heap, every query uses the RocksDB state store regardless of the session config.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwise import storage
from shelfwise.session import session_settings, with_capped_shuffle_partitions
from shelfwise.sources.warehouse import Warehouse

_MIN_FILE_BYTES = 128 * 1024
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


class ChainedQueries:
    """An upstream query and a downstream query that reads its output. If either fails, the other is stopped."""

    def __init__(
        self,
        upstream: StreamingQuery,
        start_downstream: Callable[[], StreamingQuery],
        interval: str | None,
    ):
        if not interval:
            upstream.awaitTermination()
        try:
            self.queries = [upstream, start_downstream()]
        except BaseException:
            upstream.stop()
            raise

    def awaitTermination(self) -> None:
        """Block until both queries terminate or either one fails."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both queries."""
        for query in self.queries:
            query.stop()


def replay(df: DataFrame, arrival_col: str, num_batches: int = 3) -> DataFrame:
    """Replay a table as a stream of roughly ``num_batches`` micro-batches, e.g. for a backfill.

    The stream's input files are range-partitioned by ``arrival_col``.
    """
    spark = df.sparkSession
    batch_bytes = storage.estimate_size_bytes(df) / num_batches
    parallelism = min(
        math.ceil(batch_bytes / _MIN_FILE_BYTES), spark.sparkContext.defaultParallelism
    )
    files_per_batch = max(
        math.ceil(batch_bytes / storage.ROW_GROUP_BYTES), parallelism, 1
    )
    folder = f"{storage.scratch_dir(spark, 'replay')}/rows"
    df.repartitionByRange(num_batches * files_per_batch, arrival_col).write.parquet(
        folder
    )

    # AQE cannot coalesce the shuffle partitions of a stateful query, so cap them based on the known input size.
    session = with_capped_shuffle_partitions(spark, files_per_batch)
    return (
        session.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def deduplicate_stream(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep only the first row for each key across all micro-batches.

    Spark's streaming deduplication shuffles every row, which would send all duplicates of a hot key to one task.
    To reduce that skew, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.Table.from_batches([batch])
                .select(key_cols)
                .append_column("_row", [np.arange(len(batch))])
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        key_cols
    )


def commit_each_batch(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[Warehouse, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that writes to a warehouse using ``write_batch``, with one commit per batch.

    Each commit records the batch ID, so a batch that Spark replays after a restart is not written twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(stream.sparkSession, output)
        if batch_id <= warehouse.last_batch_id:
            # An already committed batch must still run, or the next batch would be missing its state updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with storage.scratch_scope(stream.sparkSession), warehouse.commit(batch_id):
            write_batch(warehouse, batch_df)

    return start(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(commit_batch),
        output,
        interval,
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``output``.

    The query triggers every ``interval``, e.g. ``"1 minute"``. If omitted, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config at startup, so the overrides are only needed until then.
    with _start_lock, session_settings(spark, _STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{output}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
