"""Explicit schemas for the source tables, which avoid a schema inference pass on every read."""

from __future__ import annotations

from collections.abc import Mapping

RELATIONS = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")

REVIEW_FIELDS = {
    "review_id": "bigint",
    "asin": "string",
    "helpful": "string",
    "overall": "int",
    "review_text": "string",
    "review_time": "string",
    "reviewer_id": "string",
    "reviewer_name": "string",
    "summary": "string",
    "unix_review_time": "bigint",
}

PRODUCT_FIELDS = {
    "asin": "string",
    "title": "string",
    "brand": "string",
    "price": "double",
    "description": "string",
    "image_url": "string",
    "categories": "array<array<string>>",
    "related": "struct<"
    + ", ".join(f"{relation}: array<string>" for relation in RELATIONS)
    + ">",
    "sales_rank": "map<string, bigint>",
}

CHANGE_FIELDS = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp",
    **REVIEW_FIELDS,
}
REVIEW_RECORD_FIELDS = {
    "record_no": "bigint",
    "file_name": "string",
    "raw_text": "string",
}
PRODUCT_LINE_FIELDS = {"line_no": "bigint", "file_name": "string", "raw_text": "string"}
SEARCH_PHRASE_FIELDS = {"search_id": "bigint", "phrase": "string"}
SITE_LOG_FIELDS = {
    "event_id": "bigint",
    "logged_at": "timestamp",
    "event_type": "string",
    "visitor_id": "bigint",
    "reviewer_id": "string",
    "asin": "string",
    "referrer": "string",
    "status": "int",
    "millis": "int",
    "props": "string",
}

# Parse status of a raw record: valid, malformed, or without data (a header or an empty line).
OK = "ok"
REJECTED = "rejected"
SKIPPED = "skipped"


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
