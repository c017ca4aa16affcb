"""Infer a delivery's fields, types and value counts to detect schema drift before loading.

Spark's built-in inference returns only the types, as a Python object. These aggregations return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import parse_integer
from shelfwise.sources import catalog_json, review_csv
from shelfwise.sources.schemas import REVIEW_FIELDS

DECIMAL_PATTERN = r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

_JSON_OBJECT_TYPE = "map<string, variant>"


def infer_review_columns(records: DataFrame) -> DataFrame:
    """Infer each CSV column's name and narrowest type, with non-null (``filled``) and integer (``integers``) counts.

    The first record of each file is treated as its header, regardless of content.
    """
    headers = records.groupBy("file_name").agg(F.min("record_no").alias("record_no"))
    first_header = review_csv.split_records(records.orderBy("record_no").limit(1))
    values = (
        review_csv.split_records(records.join(headers, "record_no", "left_anti"))
        .filter("complete")
        .select(F.posexplode(F.array(*REVIEW_FIELDS)).alias("field_no", "value"))
        .withColumn("integer", parse_integer(F.col("value")))
    )
    counts = values.groupBy("field_no").agg(
        F.count("value").alias("filled"),
        F.count("integer").alias("integers"),
        F.count(F.col("integer").try_cast("int")).alias("small_integers"),
        F.count_if(F.col("value").rlike(DECIMAL_PATTERN)).alias("decimals"),
    )
    non_null_count = F.col("filled")
    data_type = (
        F.when(non_null_count == 0, "string")
        .when(non_null_count == F.col("small_integers"), "int")
        .when(non_null_count == F.col("integers"), "bigint")
        .when(non_null_count == F.col("decimals"), "double")
        .otherwise("string")
    )
    header_name = F.get(
        first_header.select(F.array(*REVIEW_FIELDS)).scalar(), "field_no"
    )
    positions = records.sparkSession.range(len(REVIEW_FIELDS)).select(
        F.col("id").cast("int").alias("field_no")
    )
    return (
        positions.join(counts, "field_no", "left")
        .fillna(0)
        .select(
            "field_no",
            F.coalesce(header_name, F.format_string("_c%d", "field_no")).alias(
                "column_name"
            ),
            data_type.alias("data_type"),
            "filled",
            "integers",
        )
    )


def infer_catalog_fields(lines: DataFrame) -> DataFrame:
    """Return the ``parent`` (empty at the root), type and non-null count of each field in the top two JSON levels."""
    objects = lines.select(
        F.explode(
            F.array(catalog_json.single_value(F.col("raw_text"), _JSON_OBJECT_TYPE))
        ).alias("line")
    )
    nested = F.transform(
        F.map_entries("line"),
        lambda entry: _build_level_struct(
            entry.key, entry.value.try_cast(_JSON_OBJECT_TYPE)
        ),
    )
    fields = (
        objects.select(
            F.inline(
                F.array_prepend(nested, _build_level_struct(F.lit(""), F.col("line")))
            )
        )
        .select(
            "parent",
            F.inline(_deduplicate_entries(F.col("members"))).alias("field", "value"),
        )
        .withColumn("schema", F.schema_of_variant("value"))
        .withColumn("kind", _infer_json_type(F.col("schema")))
    )
    data_type = (
        F.when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(F.bool_and(F.col("kind").isin("long", "double")), "double")
        .otherwise("string")
    )
    return fields.groupBy("parent", "field").agg(
        data_type.alias("data_type"), F.count("kind").alias("filled_lines")
    )


def _build_level_struct(parent: Column, members: Column) -> Column:
    return F.struct(parent.alias("parent"), members.alias("members"))


def _deduplicate_entries(members: Column) -> Column:
    """Deduplicate a JSON object's entries by key, keeping the last occurrence."""
    reversed_keys = F.reverse(F.map_keys(members))
    return F.filter(
        F.reverse(F.map_entries(members)),
        lambda entry, index: F.array_position(reversed_keys, entry.key) == index + 1,
    )


def _infer_json_type(schema: Column) -> Column:
    """Map a variant schema to a JSON type, or null for JSON null. Variants store integers over 64 bits as decimals."""
    return (
        F.when(schema.rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$"), "long")
        .when(schema.rlike("^(DECIMAL|DOUBLE)"), "double")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "struct")
        .when(schema == "STRING", "string")
    )
