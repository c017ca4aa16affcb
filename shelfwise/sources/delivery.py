"""Read a raw delivery of review and catalog data. Jobs accept any of these sources:

* Explicit :class:`Files`: CSV with a header row and JSON Lines, each a file or a directory.
* A directory with those files under ``reviews`` and ``products``.
* An archive: a directory with the tables ``review_records`` and ``product_lines``, one numbered row per record.

Jobs that only need reviews also accept a direct path to the CSV file or directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import storage
from shelfwise.session import run_concurrently
from shelfwise.sources import catalog_json, raw_files, review_csv, tables
from shelfwise.sources.schemas import OK, PRODUCT_FIELDS, REJECTED, REVIEW_FIELDS


@dataclass(frozen=True)
class Files:
    """Paths to a delivery's review and product files."""

    reviews: str
    products: str


Source = str | Files


def resolve_paths(spark: SparkSession, source: Source) -> Files:
    """Resolve the review and product paths of a non-archived delivery."""
    if isinstance(source, Files):
        return source
    return Files(
        f"{source}/reviews" if storage.exists(spark, f"{source}/reviews") else source,
        f"{source}/products",
    )


def review_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read a delivery's numbered raw review records. Records read from files also include their ``layout``."""
    if _is_archived(spark, source, "review_records"):
        return storage.spread(tables.review_records(spark, source), "record_no")
    return raw_files.assemble_csv_records(
        raw_files.read_lines(spark.read, resolve_paths(spark, source).reviews)
    )


def product_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read a delivery's numbered raw catalog lines."""
    if _is_archived(spark, source, "product_lines"):
        return storage.spread(tables.product_lines(spark, source), "line_no")
    return raw_files.lines(spark, resolve_paths(spark, source).products)


def parse_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Parse a delivery's review records and tag each with a ``status``."""
    return review_csv.parse_records(review_records(spark, source))


def parse_products(
    spark: SparkSession, source: Source, bare_names: bool = False
) -> DataFrame:
    """Parse a delivery's catalog lines and tag each with a ``status``."""
    if _is_archived(spark, source, "product_lines"):
        return catalog_json.parse_lines(product_lines(spark, source), bare_names)
    return catalog_json.read_files(
        spark, resolve_paths(spark, source).products, bare_names
    )


def sound_reviews(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the valid reviews from parsed records."""
    return parsed_df.filter(F.col("status") == OK).select(*extra_cols, *REVIEW_FIELDS)


def select_valid_products(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the valid products from parsed catalog lines."""
    return parsed_df.filter(F.col("status") == OK).select(*extra_cols, *PRODUCT_FIELDS)


def select_rejected_records(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the file name and raw text of records or lines that failed to parse."""
    return parsed_df.filter(F.col("status") == REJECTED).select(
        *extra_cols, "file_name", "raw_text"
    )


def unpack(spark: SparkSession, archive_dir: str, with_products: bool = True) -> str:
    """Restore an archived delivery as files in a scratch directory and return its path."""
    output_dir = storage.scratch_dir(spark, "delivery")
    steps = [
        lambda: unpack_reviews(tables.review_records(spark, archive_dir), output_dir)
    ]
    if with_products:
        steps.append(
            lambda: unpack_products(
                tables.product_lines(spark, archive_dir), output_dir
            )
        )
    run_concurrently(spark, *steps)
    return output_dir


def unpack_reviews(records: DataFrame, output_dir: str) -> None:
    """Write archived records, including malformed ones, in order as CSV files under ``<output_dir>/reviews``.

    Large files are split into roughly equal parts, each with a header, so no single task writes the whole file.
    """
    is_header = F.col("raw_text") == review_csv.HEADER
    headers = records.select(
        F.lit(None), "file_name", F.lit(review_csv.HEADER)
    ).distinct()
    sorted_df = _range_partition_and_sort(
        records.filter(~is_header).union(headers), "record_no"
    )
    is_first_in_partition = F.monotonically_increasing_id() % 2**33 == 0
    text = F.concat_ws(
        "\n", F.when(is_first_in_partition & ~is_header, review_csv.HEADER), "raw_text"
    )
    _write_files(sorted_df.withColumn("raw_text", text), f"{output_dir}/reviews")


def unpack_products(lines: DataFrame, output_dir: str) -> None:
    """Write archived lines in order as JSON Lines files under ``<output_dir>/products``."""
    _write_files(_range_partition_and_sort(lines, "line_no"), f"{output_dir}/products")


def _is_archived(spark: SparkSession, source: Source, table: str) -> bool:
    return isinstance(source, str) and tables.has(spark, source, table)


def _range_partition_and_sort(df: DataFrame, order_col: str) -> DataFrame:
    return df.repartitionByRange("file_name", order_col).sortWithinPartitions(
        "file_name", order_col
    )


def _write_files(df: DataFrame, output_dir: str) -> None:
    df.select("file_name", "raw_text").write.partitionBy("file_name").option(
        "maxRecordsPerFile", 0
    ).text(output_dir)
