"""Read raw files into numbered records, in parallel even within a single large file.

Spark's CSV reader processes a multiline file in one task, lets a malformed record consume the valid records after
it, and does not report record positions. This module reads files as plain text lines instead, which are splittable.
The result matches a sequential read: any number of lines are merged into one record if that record is well-formed
and has as many fields as the header. Every other line becomes its own record.

*Split lines* are rows of ``file_name``, ``split``, ``id`` and ``raw_text``. Splits follow file order, and ids are
consecutive within each split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfwise.operators.joins import lookup, lookup_unique
from shelfwise.sources import review_csv
from shelfwise.storage import materialize


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read a file or directory as split lines, without assigning ids."""
    text_df = reader.options(lineSep="\n", recursiveFileLookup="true").text(path)
    lines_with_metadata = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return lines_with_metadata.toDF("file_name", "split", "raw_text")


def table_to_split_lines(lines_df: DataFrame) -> DataFrame:
    """Convert a table of ``line_no``, ``file_name`` and ``raw_text`` to the format returned by :func:`read_lines`."""
    sorted_df = lines_df.repartitionByRange(
        "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")
    return sorted_df.select(
        "file_name", F.spark_partition_id().alias("split"), "raw_text"
    )


def lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``line_no``, ``file_name`` and ``raw_text``, numbered from 0 across files in name order."""
    split_lines = materialize(_with_ids(read_lines(spark.read, path)))
    return _with_line_numbers(split_lines, _compute_split_offsets(split_lines)).select(
        "line_no", "file_name", "raw_text"
    )


def assemble_csv_records(split_lines: DataFrame) -> DataFrame:
    """Assemble lines into CSV records with ``record_no``, ``file_name``, ``raw_text`` and the file's ``layout``.

    ``record_no`` is the record's first line number. Only lines that belong to multiline records are shuffled.
    """
    text = F.col("raw_text")
    parse_inputs = {"as_start": text, "as_sequel": F.concat(F.lit('"'), text)}
    flagged_df = _with_ids(split_lines).withColumn(
        "is_mark", ~text.rlike(rf"\A{review_csv.QUOTED_CONTENT_PATTERN}\z")
    )
    field_counts = {
        name: F.when(F.col("is_mark"), review_csv.field_count(expr))
        for name, expr in parse_inputs.items()
    }
    lines_df = materialize(flagged_df.withColumns(field_counts))

    splits = _compute_split_offsets(
        lines_df,
        F.min_by("raw_text", "id").alias("raw_text"),
        F.max(_record_boundary("id")).alias("border"),
    )
    by_file = Window.partitionBy("file_name").orderBy("split")
    prev_boundary = F.max(F.col("border") + F.col("shift")).over(
        by_file.rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumns(
        {"raw_text": F.first("raw_text").over(by_file), "border": prev_boundary}
    )
    numbered_df = _with_line_numbers(
        lines_df, materialize(review_csv.with_layout(splits))
    )

    assigned_df = lookup_unique(
        numbered_df,
        _find_multiline_record_lines(numbered_df.filter("is_mark")),
        "line_no",
        "left",
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "raw_text")))["raw_text"], "\n"
    )
    multiline_parts = assigned_df.dropna(subset="record_no")
    multiline_df = multiline_parts.groupBy("record_no", "file_name", "layout").agg(
        record_text.alias("raw_text")
    )
    return multiline_df.union(
        assigned_df.filter(F.isnull("record_no")).select(
            "line_no", "file_name", "layout", "raw_text"
        )
    )


def _with_ids(split_lines: DataFrame) -> DataFrame:
    return split_lines.withColumn("id", F.monotonically_increasing_id())


def _compute_split_offsets(split_lines: DataFrame, *aggs: Column) -> DataFrame:
    """Return one row per split with the offset (``shift``) that converts its ids to line numbers.

    The running sum executes in a single task, but its input is no larger than the split list Spark uses for the scan.
    """
    splits = split_lines.groupBy("file_name", "split").agg(
        F.min("id").alias("id"), F.count("*").alias("lines"), *aggs
    )
    offset = (
        F.sum("lines").over(Window.orderBy("file_name", "split"))
        - F.col("lines")
        - F.col("id")
    )
    return splits.withColumn("shift", offset).drop("id", "lines")


def _with_line_numbers(split_lines: DataFrame, splits: DataFrame) -> DataFrame:
    return lookup(split_lines, splits, ["file_name", "split"]).withColumn(
        "line_no", F.col("id") + F.col("shift")
    )


def _record_boundary(position_col: str) -> Column:
    """Return the boundary before a line that cannot continue a record, or after a line that can only end one."""
    must_end_record = (F.col("as_sequel") > 0) & (F.col("as_start") >= 0)
    return F.when(F.col("as_sequel") == 0, F.col(position_col)).when(
        must_end_record, F.col(position_col) + 1
    )


def _find_multiline_record_lines(quote_lines: DataFrame) -> DataFrame:
    """Map each ``line_no`` of a multiline record to its ``record_no``, the record's first line number.

    Only lines with an unescaped (not doubled) quote matter. Each has two field counts: ``as_start`` when parsed as
    the start of a record, and ``as_sequel`` when parsed as the continuation of an open quoted field. Record
    boundaries divide these lines into groups, usually pairs, that are parsed independently.
    """
    preceding = (
        Window.partitionBy("file_name", "split")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    current_boundary = F.when(F.col("as_sequel") == 0, F.col("line_no"))
    groups = (
        quote_lines.withColumn(
            "border",
            F.greatest(
                "border",
                F.max(_record_boundary("line_no")).over(preceding),
                current_boundary,
            ),
        )
        .filter((F.col("as_start") < 0) | (F.col("as_sequel") != 0))
        .groupBy("file_name", "border", "layout.width")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("line_no", "as_start", "as_sequel"))
            ).alias("marks")
        )
    )

    def build_state(field_count: Column, last_line: Column) -> Column:
        return F.struct(field_count.alias("fields"), last_line.alias("last_line"))

    def update_state(state: Column, line: Column) -> Column:
        field_count = (F.abs(line.as_sequel) - state.fields - 1) * F.signum(
            line.as_sequel
        ).cast("int")
        return F.when(
            state.fields < 0, build_state(field_count, line.line_no)
        ).otherwise(state)

    def find_record_span(line: Column, index: Column) -> Column:
        def finalize_span(state: Column) -> Column:
            return F.when(
                (line.as_start < 0) & (state.fields == F.col("width")),
                F.array(line.line_no, state.last_line),
            )

        next_lines = F.slice("marks", index + 2, "width")
        return F.aggregate(
            next_lines,
            build_state(line.as_start, line.line_no),
            update_state,
            finalize_span,
        )

    def append_non_overlapping(acc: Column, span: Column) -> Column:
        overlaps_previous = span[0] <= F.try_element_at(acc, F.lit(-1))[1]
        return F.when(overlaps_previous, acc).otherwise(F.array_append(acc, span))

    candidate_spans = F.array_compact(F.transform("marks", find_record_span))
    record_spans = F.aggregate(
        candidate_spans, F.array().cast("array<array<bigint>>"), append_non_overlapping
    )
    start_line = F.col("col")[0]
    end_line = F.col("col")[1]
    line_no = F.explode(F.sequence(start_line, end_line)).alias("line_no")
    return groups.select(F.explode_outer(record_spans)).select(
        start_line.alias("record_no"), line_no
    )
