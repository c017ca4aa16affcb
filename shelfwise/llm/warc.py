"""WARC records (ISO 28500) as columns, and the canonical form of their URLs. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.expressions import let

_BLANK_LINE = "\r\n\r\n"
_URL_PATTERN = r"(?is)^(https?)://(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#]+)(?::(\d*))?((?:/[^?#]*)?)(?:\?([^#]*))?(?:#.*)?\z"

# Query parameters that say where a visitor came from, not which page is meant.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_\w*|fbclid|gclid|msclkid)(?:=|$)"


def parse_records(raw: DataFrame) -> DataFrame:
    """The fields of each uncompressed ``record``, one row for each. What is missing or malformed is null.

    ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``refers_to`` and ``payload_digest`` are
    the WARC header's; ``status``, ``headers`` (``name`` and ``value``, in order) and ``payload`` the HTTP message's.
    A record is ``truncated`` if it says so, or if it is shorter than it says.
    """
    record = F.col("record").cast("binary")
    heads = raw.select(
        record.alias("record"),
        F.substring_index(record.cast("string"), _BLANK_LINE, 2).alias("heads"),
    )
    warc_head = F.substring_index("heads", _BLANK_LINE, 1)
    block_start = F.octet_length(warc_head) + len(_BLANK_LINE)
    http_head = F.make_valid_utf8(
        F.substr(F.col("heads").cast("binary"), block_start + 1).cast("string")
    )
    # As a generator the heads are cut once per record; a projection would be copied into later filters.
    parts = F.struct(
        _parse_headers(F.make_valid_utf8(warc_head)).alias("warc"),
        F.regexp_extract(http_head, r"^HTTP/[\d.]+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(http_head).alias("http"),
        block_start.alias("block_start"),
        (F.octet_length("heads") + len(_BLANK_LINE)).alias("payload_start"),
    )

    def field(name: str) -> Column:
        return header(F.col("warc"), name)

    is_http = F.isnotnull("status")
    block_end = F.try_add("block_start", field("content-length").try_cast("int"))
    payload = F.substring(
        "record", F.col("payload_start") + 1, F.try_subtract(block_end, "payload_start")
    )
    return heads.select("record", F.inline(F.array(parts))).select(
        field("warc-record-id").alias("record_id"),
        F.lower(field("warc-type")).alias("warc_type"),
        F.btrim(field("warc-target-uri"), F.lit("<>")).alias("target_uri"),
        field("warc-date").try_cast("timestamp").alias("warc_date"),
        field("warc-profile").alias("profile"),
        field("warc-refers-to").alias("refers_to"),
        field("warc-payload-digest").alias("payload_digest"),
        (
            F.isnotnull(field("warc-truncated"))
            | ~(block_end <= F.length("record")).eqNullSafe(True)
        ).alias("truncated"),
        "status",
        F.when(is_http, F.col("http")).alias("headers"),
        F.when(is_http, payload).alias("payload"),
    )


def header(headers: Column, name: str) -> Column:
    """The value of the first header with a lower-case ``name``, or null."""
    return F.get(F.filter(headers, lambda field: F.lower(field["name"]) == name), 0)[
        "value"
    ]


def canonical_url(url: Column) -> Column:
    """The key under which an archive files an HTTP or HTTPS address; null for anything else.

    Scheme, user, ``www.``, default port, fragment and tracking parameters go. The host is lower-cased, dot segments
    and percent escapes are normalised as in RFC 3986, and parameters are sorted.
    """

    def canonical(parts: Column) -> Column:
        scheme, host, port, path, query = (parts[n] for n in range(5))
        default_port = F.when(F.lower(scheme) == "https", "443").otherwise("80")
        parameters = F.filter(
            F.split(_normalise_percent_encoding(query), "&"),
            lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
        )
        address = F.concat(
            F.regexp_replace(F.lower(host), r"^www\.|\.$", ""),
            F.when((port == "") | (port == default_port), "").otherwise(
                F.concat(F.lit(":"), port)
            ),
            _remove_dot_segments(_normalise_percent_encoding(path)),
        )
        key = F.concat_ws(
            "?",
            address,
            F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit("")),
        )
        return F.when(host != "", key)

    return let(
        F.array(
            *(
                F.regexp_extract(F.trim(url), _URL_PATTERN, group)
                for group in range(1, 6)
            )
        ),
        canonical,
    )


def _parse_headers(head: Column) -> Column:
    """The named fields of a header block, with folded lines joined."""
    lines = F.regexp_extract_all(
        F.regexp_replace(head, r"\r\n[ \t]+", " "),
        F.lit(r"\r\n([^:\r\n]++:[^\r\n]*+)"),
        1,
    )

    def named(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.trim(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return F.transform(lines, named)


def _normalise_percent_encoding(text: Column) -> Column:
    """Escapes of letters, digits and ``-._~`` decoded, and all others in upper case."""

    def normal(part: Column) -> Column:
        code = F.upper(F.substring(part, 2, 2))
        rest = F.substr(part, F.lit(4))
        unreserved = code.rlike("2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E")
        escape = F.when(unreserved, F.unhex(code).cast("string")).otherwise(
            F.concat(F.lit("%"), code)
        )
        return F.when(part.rlike(r"^%\p{XDigit}{2}"), F.concat(escape, rest)).otherwise(
            part
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normal), "")


def _remove_dot_segments(path: Column) -> Column:
    def walk(so_far: Column, segment: Column) -> Column:
        parent = F.regexp_replace(so_far, r"/[^/]*+\z", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", so_far)
            .otherwise(F.concat(so_far, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"(^|/\.\.?)\z", "$1/"), F.lit("/[^/]*"), 0
    )
    return F.aggregate(segments, F.lit(""), walk)
