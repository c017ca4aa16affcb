"""Tests for WARC parsing and revisit resolution. All crawl records, including malformed ones, are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import revisits, warc
from tests.compare import assert_same_rows
from tests.llm import made_up

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def record(warc_type, name, url, minute, status, http=(), fields=(), payload=b""):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *http, "", ""]).encode() + payload
        if status
        else b""
    )
    date = (
        "never"
        if minute is None
        else f"{(datetime(2024, 1, 1) + timedelta(minutes=minute)).isoformat()}Z"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {name}",
        f"warc-target-uri:{url}",
        f"WARC-Date: {date}",
    ]
    return (
        "\r\n".join(
            [*header_lines, *fields, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, url, minute, *http, fields=(), payload=None, status=200):
    return record(
        "response",
        name,
        url,
        minute,
        status,
        http,
        fields,
        name.encode() if payload is None else payload,
    )


def revisit(name, url, minute, *http, fields=(), status=304):
    return record(
        "revisit", name, url, minute, status, http, [NOT_MODIFIED_HEADER, *fields]
    )


def resolve_records(spark, records):
    raw_df = made_up.with_conflicting_columns(
        spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))
    )
    return revisits.resolve_revisits(
        made_up.with_conflicting_columns(warc.parse_records(raw_df))
    )


def test_validators_determine_revisit_outcome(spark):
    # Each case is (response headers, revisit headers, revisit WARC fields, expected outcome).
    cases = [
        (['ETag: "a"'], ['etag:"a"'], [], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], [], "resolved"),
        (['ETag: W/"a"'], ['ETag: W/"a"'], [], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], [], "mismatch"),
        (
            ['ETag: "a"', LAST_MODIFIED_HEADER],
            ['ETag: "b"', LAST_MODIFIED_HEADER],
            [],
            "mismatch",
        ),
        ([LAST_MODIFIED_HEADER], ['ETag: "a"'], [], "mismatch"),
        (['ETag: "a"', LAST_MODIFIED_HEADER], [LAST_MODIFIED_HEADER], [], "resolved"),
        (
            [LAST_MODIFIED_HEADER],
            [LAST_MODIFIED_HEADER.replace("00 GMT", "01 GMT")],
            [],
            "mismatch",
        ),
        (['ETag: "a"'], [], [], "unvalidated"),
        ([], [], [], "resolved"),
        (['ETag: "a"'], [], ["WARC-Refers-To: stored"], "resolved"),
        (['ETag: "a"'], ['ETag: "a"'], ["WARC-Refers-To: another"], "mismatch"),
        (['ETag: "a"'], [], ["WARC-Payload-Digest: SHA1:abc"], "resolved"),
        (['ETag: "a"'], ['ETag: "a"'], ["WARC-Payload-Digest: sha1:XYZ"], "mismatch"),
        (['ETag: "a"'], ['ETag: "a"'], ["WARC-Payload-Digest: sha256:XYZ"], "resolved"),
    ]
    records, expected = [], []
    for case_id, (response_headers, revisit_headers, fields, outcome) in enumerate(
        cases
    ):
        url = f"http://a.example/{case_id}"
        records.append(
            response(
                "stored",
                url,
                1,
                *response_headers,
                fields=["WARC-Payload-Digest: sha1:ABC"],
            )
        )
        records.append(revisit(str(case_id), url, 2, *revisit_headers, fields=fields))
        expected.append(
            (str(case_id), outcome, b"stored" if outcome == "resolved" else None)
        )
    assert_same_rows(
        resolve_records(spark, records).select("record_id", "outcome", "payload"),
        expected,
    )


def test_merges_allowed_headers_and_preserves_payload_bytes(spark):
    payload = b"\xff\xfe\r\n\r\n" + bytes(range(256)) * 8000
    response_headers = [
        "Content-Length: 9",
        "Content-Type: a/b",
        "Set-Cookie: 1",
        "set-cookie: 2",
        "X-Old: café\r\n\tfolded",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "SET-COOKIE: 3",
        "Set-Cookie: 4",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 1:2",
    ]
    full_response = response(
        "1", "https://é.example", 1, *response_headers, payload=payload
    )
    records = [full_response, revisit("2", "<http://é.example/>", 2, *revisit_headers)]
    [resolved] = resolve_records(spark, records).collect()
    expected_headers = [
        *response_headers[:2],
        "X-Old: café folded",
        "SET-COOKIE: 3",
        "Set-Cookie: 4",
        "Age: 1:2",
    ]
    assert [": ".join(field) for field in resolved.headers] == expected_headers
    assert (resolved.status, resolved.payload) == (200, payload)


def test_handles_malformed_and_edge_case_records(spark):
    url = "http://a.example/"
    records = [
        *(None, b"", b"\xff\xfe", b"WARC/1.1\r\n\r\n"),
        *[response("a", url, 1), response("b", url, 1, payload=b"")] * 2,
        response("error", url, 2, status=500),
        response("marked", url, 2, fields=["WARC-Truncated: length"]),
        response("cut short", url, 2)[:-8],
        response("undated", url, None),
        response("nowhere", "dns:a.example", 1),
        record(
            "revisit",
            "same digest",
            url,
            5,
            200,
            fields=["WARC-Profile: x/identical-payload-digest"],
        ),
        revisit("same instant", url, 1),
        *[revisit("twice", url, 3)] * 2,
        revisit("no block", url, 3, status=None),
        revisit("no date", url, None),
        revisit("no address", "dns:a.example", 3),
    ]
    expected = [
        ("same instant", "no_earlier_response", None, None),
        *((name, "resolved", "b", b"") for name in ("twice", "twice", "no block")),
        *((name, "unusable", None, None) for name in ("no date", "no address")),
    ]
    assert_same_rows(
        resolve_records(spark, records).select(
            "record_id", "outcome", "response_id", "payload"
        ),
        expected,
    )
    assert resolve_records(spark, []).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_matches_brute_force_with_skewed_urls(spark):
    rng = random.Random(1)
    fetches = [
        (
            f"http://a.example/{max(0, rng.randint(-40, 20))}",
            rng.randrange(99),
            f"{n:03d}",
        )
        for n in range(600)
    ]
    response_fetches = fetches[:100]
    revisit_fetches = fetches[100:]
    expected = []
    for url, minute, name in revisit_fetches:
        latest = max(
            (
                fetch
                for fetch in response_fetches
                if fetch[0] == url and fetch[1] < minute
            ),
            default=None,
        )
        expected.append((name, latest and latest[2].encode()))
    records = [
        build_record(name, url, minute)
        for build_record, group in (
            (response, response_fetches),
            (revisit, revisit_fetches),
        )
        for url, minute, name in group
    ]
    assert_same_rows(
        resolve_records(spark, records).select("record_id", "payload"), expected
    )


def test_canonical_urls(spark):
    expected = {
        "HTTPS://user@WWW.A.Example.:443#top": "a.example/",
        "http://a.example:443/A/./b/../c/": "a.example:443/A/c/",
        "http://a.example/../x/..": "a.example/",
        "http://a.example/%7euser/%2f%c3%a9%zz%": "a.example/~user/%2F%C3%A9%zz%",
        "http://a.example?b=2&utm_source=x&&a=%31": "a.example/?a=1&b=2",
        "http://[::1]:80//a?gclid=1": "[::1]//a",
        **dict.fromkeys(
            [None, "", "mailto:a@b.example", "http://", "http://a.example:port/"]
        ),
    }
    urls = spark.createDataFrame(pa.table({"url": list(expected)}))
    assert_same_rows(
        urls.withColumn("canonical", warc.canonical_url(F.col("url"))), expected.items()
    )
