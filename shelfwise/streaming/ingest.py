"""Streaming queries that append incoming records to a table with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise import storage
from shelfwise.functions.text import digest
from shelfwise.models.hashed_tfidf import HashedTfidf, explode_buckets
from shelfwise.operators.prepare import filter_reviews_with_text
from shelfwise.sources import raw_files, review_csv
from shelfwise.sources.schemas import REJECTED, REVIEW_FIELDS, SKIPPED, to_ddl
from shelfwise.streaming import runtime

_RECORDS_SCHEMA = to_ddl(
    {"file_name": "string", "raw_text": "string", **REVIEW_FIELDS, "status": "string"}
)
_SCORES_SCHEMA = (
    "change_id bigint, review_id bigint, bucket int, token_count bigint, weight double"
)


def start_ingest(
    spark: SparkSession,
    input_dir: str,
    output: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> runtime.ChainedQueries:
    """Ingest CSV files as they arrive in ``input_dir``, deduplicating reviews on all ten fields.

    The first query parses each batch of files with the splittable batch reader and stages the records. The second
    performs stateful deduplication, which also covers batches that were staged twice. Valid and rejected records
    go to separate partitions of the same table, so that a single commit covers both.
    """
    staging_dir = f"{output}/staged"

    def stage_batch(lines: DataFrame, _batch_id: int) -> None:
        with storage.scratch_scope(spark):
            parsed_df = review_csv.parse_records(raw_files.assemble_csv_records(lines))
            parsed_df.filter(F.col("status") != SKIPPED).drop("record_no").write.mode(
                "append"
            ).parquet(staging_dir)

    def start_deduplication() -> StreamingQuery:
        rejected_file = F.when(F.col("status") == REJECTED, F.col("file_name")).alias(
            "rejected_in"
        )
        record_hash = digest(
            F.to_json(F.struct(*REVIEW_FIELDS, "raw_text", rejected_file))
        )
        records = (
            spark.readStream.schema(_RECORDS_SCHEMA)
            .parquet(staging_dir)
            .withColumn("identity", record_hash)
        )
        writer = (
            runtime.deduplicate_stream(records, ["identity"])
            .drop("identity")
            .writeStream.partitionBy("status")
        )
        return runtime.start(
            spark,
            writer.format("parquet").option("path", f"{output}/records"),
            output,
            interval,
        )

    line_stream = raw_files.read_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), input_dir
    )
    staging_query = runtime.start(
        spark, line_stream.writeStream.foreachBatch(stage_batch), staging_dir, interval
    )
    return runtime.ChainedQueries(staging_query, start_deduplication, interval)


def read_ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the records written so far by :func:`start_ingest`, including their ``status``."""
    return spark.read.schema(_RECORDS_SCHEMA).parquet(f"{output}/records")


def start_scoring(
    changes: DataFrame, model: HashedTfidf, output: str, interval: str | None = None
) -> StreamingQuery:
    """Score the review text of each change with a fitted model, deduplicating on ``change_id``."""
    unique_changes = runtime.deduplicate_stream(
        filter_reviews_with_text(changes).select(
            "change_id", "review_id", "review_text"
        ),
        ["change_id"],
    )
    scores = explode_buckets(model.transform(unique_changes), "change_id", "review_id")
    writer = scores.writeStream.format("parquet").option("path", f"{output}/scores")
    return runtime.start(changes.sparkSession, writer, output, interval)


def read_scored_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores written so far by :func:`start_scoring`, one row per change and hash bucket."""
    return spark.read.schema(_SCORES_SCHEMA).parquet(f"{output}/scores")
