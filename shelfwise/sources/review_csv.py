"""Parse review CSV deliveries, and read and write lossless CSV exports.

A double-quoted field may contain commas, line breaks and escaped (doubled) quotes, and must close immediately before
a comma or the end of the record. Backslashes, and quotes inside unquoted fields, are literal. A record is valid if it
has as many fields as its file's header and its id is an integer. Fields are read as strings and cast afterwards, so
a non-numeric rating nulls that value instead of rejecting the whole review.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import parse_integer
from shelfwise.sources.schemas import OK, REJECTED, REVIEW_FIELDS, SKIPPED, to_ddl

# Default header of a delivered file. The unnamed first column is the review id.
HEADER = ",asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime"
REQUIRED_COLUMNS = ("review_id", "asin", "review_text")

# With default options, Spark's parser would rewrite CRLF inside quoted fields and treat NUL as an escape character.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long inputs.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{QUOTED_CONTENT_PATTERN}"|(?!")[^,\n]*+'


def parse_records(records: DataFrame) -> DataFrame:
    """Parse and validate each row of ``record_no``, ``file_name`` and ``raw_text`` independently.

    Uses the ``layout`` column if present, otherwise the default header. Adds a ``status``, keeps ``raw_text`` for
    rejected records, and populates the review columns for valid ones.
    """
    if "layout" in records.columns:
        header, positions = F.col("layout.header"), [
            F.col("layout.places")[name] for name in REVIEW_FIELDS
        ]
        expected_field_count = F.when(F.isnull("layout.refusal"), F.col("layout.width"))
    else:
        header, positions, expected_field_count = (
            F.lit(HEADER),
            range(len(REVIEW_FIELDS)),
            len(REVIEW_FIELDS),
        )
    raw_values = {
        name: _unquote(F.get("fields", position))
        for name, position in zip(REVIEW_FIELDS, positions)
    }
    is_valid = (_field_count() == expected_field_count) & parse_integer(
        raw_values["review_id"]
    ).isNotNull()
    status = (
        F.when(_strip_carriage_return(F.col("raw_text")).isin("", header), SKIPPED)
        .when(is_valid, OK)
        .otherwise(REJECTED)
    )
    typed_values = (
        F.when(
            F.col("status") == OK,
            (
                raw_values[name]
                if dtype == "string"
                else parse_integer(raw_values[name], dtype)
            ),
        ).alias(name)
        for name, dtype in REVIEW_FIELDS.items()
    )
    raw_text = F.when(F.col("status") == REJECTED, F.col("raw_text")).alias("raw_text")
    validated_df = _with_fields(records).withColumn("status", status)
    return validated_df.select(
        "record_no", "file_name", "status", raw_text, *typed_values
    )


def split_records(records: DataFrame) -> DataFrame:
    """Split ``raw_text`` into string columns (null if empty) and flag records with ten fields as ``complete``."""
    raw_values = {
        name: _unquote(F.get("fields", position))
        for position, name in enumerate(REVIEW_FIELDS)
    }
    return _with_fields(records).withColumns(
        {**raw_values, "complete": _field_count().eqNullSafe(len(REVIEW_FIELDS))}
    )


def with_layout(headers: DataFrame) -> DataFrame:
    """Replace each file's header line (``raw_text``) with a parsed ``layout`` struct.

    The struct holds the ``header`` text, its field count (``width``), the review column positions (``places``, -1 if
    missing) and the file's rejection reason, if any (``refusal``). Column names are matched ignoring ASCII case, and
    unknown columns are ignored.
    """
    case_mapping = string.ascii_uppercase, string.ascii_lowercase
    names = F.transform(
        "fields",
        lambda name: F.translate(F.coalesce(_unquote(name), F.lit("")), *case_mapping),
    )
    column_mapping = zip(REVIEW_FIELDS, HEADER.lower().split(","))
    positions = F.struct(
        *(
            (F.array_position("names", name) - 1).cast("int").alias(column)
            for column, name in column_mapping
        )
    )
    rejection_reason = F.coalesce(
        F.when(_field_count().isNull(), "malformed header"),
        F.when(
            F.size(F.array_distinct("names")) < F.size("names"), "repeated column name"
        ),
        *(
            F.when(F.col("places")[column] < 0, f"no {column} column")
            for column in REQUIRED_COLUMNS
        ),
    )
    header = _strip_carriage_return(F.col("raw_text")).alias("header")
    layout = F.struct(
        header,
        F.size("names").alias("width"),
        "places",
        rejection_reason.alias("refusal"),
    )
    parsed_headers = (
        _with_fields(headers).withColumn("names", names).withColumn("places", positions)
    )
    return parsed_headers.withColumn("layout", layout).drop(
        "raw_text", "fields", "names", "places"
    )


def field_count(text: Column) -> Column:
    """Count the CSV fields in ``text``: negated if it ends inside quotes, and 0 if a closing quote is misplaced."""
    # Collapse each complete field to a comma, so the remainder shows how the text ends.
    collapsed = F.regexp_replace(
        F.concat(_strip_carriage_return(text), F.lit(",")),
        rf"\G(?:{_FIELD_PATTERN}),",
        ",",
    )

    def count_fields(rest: Column) -> Column:
        has_open_quote = rest.rlike(rf'\A,*+"{QUOTED_CONTENT_PATTERN}\z')
        return (
            F.when(~rest.contains('"'), F.length(rest))
            .when(has_open_quote, -F.instr(rest, '"'))
            .otherwise(0)
        )

    return F.transform(F.array(collapsed), count_fields)[0]


def write_export(df: DataFrame, path: str) -> None:
    """Write flat rows to a new directory as CSV with headers. Nulls become empty fields, and empty strings ``""``."""
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    df.write.options(**DIALECT, **no_trim_options, header="true").csv(path)


def read_export(
    spark: SparkSession, path: str, schema: str = to_ddl(REVIEW_FIELDS)
) -> DataFrame:
    """Read a CSV export written by :func:`write_export`."""
    # Spark reads any field equal to nullValue as null, even if quoted. Use a sentinel that matches no
    # real value so that only unquoted empty fields become null.
    reader = spark.read.options(
        **DIALECT, header="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.schema(schema).csv(path)


def _with_fields(records: DataFrame) -> DataFrame:
    """Add a ``fields`` array with the leading well-formed fields of ``raw_text``, preserving their quotes."""
    terminated_text = F.concat(_strip_carriage_return(F.col("raw_text")), F.lit(","))
    fields = F.regexp_extract_all(terminated_text, F.lit(rf"\G({_FIELD_PATTERN}),"), 1)
    # Use a generator so the regex runs once per record; a projection would be inlined into downstream filters.
    return records.withColumn("fields", F.explode_outer(F.array(fields)))


def _field_count() -> Column:
    """Return the size of ``fields``, or null if ``raw_text`` was only partially parsed."""
    return F.when(
        F.array_join("fields", ",") == _strip_carriage_return(F.col("raw_text")),
        F.size("fields"),
    )


def _strip_carriage_return(record: Column) -> Column:
    """Strip trailing carriage returns, which remain when CRLF-terminated records are split on line feeds."""
    return F.when(record.endswith("\r"), F.rtrim(record, F.lit("\r"))).otherwise(record)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unescaped).otherwise(field)
    )
