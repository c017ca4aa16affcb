"""Resolve a crawl's not-modified revisit records to full responses.

When a server returns 304, the crawler stores only that reply. Each such revisit is as-of joined to the latest
earlier full response for its canonical URL. If their validators match, the revisit gets that response's payload
and headers, with the headers updated from its own as RFC 9111 permits (sections 3.2 and 4.3.4).

The as-of join numbers each URL's responses with a range-partitioned prefix sum, so it tolerates heavy skew, such as
one URL with a third of all records. It shuffles headers only; payloads are shuffled once, at the end, keyed by
content hash.

The output has one row per input revisit, including duplicates, with one of these ``outcome`` values:

* ``unusable``: the revisit has no date or no HTTP URL.
* ``no_earlier_response``: no full response is strictly earlier. A full response has status 200, a date and an
  untruncated payload, which may be empty. Ties on date are broken by the highest record id.
* ``mismatch``: the revisit's referenced record id, payload digest or validators do not match the response.
* ``unvalidated``: the response has validators, but the revisit has nothing to check it against.
* ``resolved``: the only outcome for which ``status``, ``headers`` and ``payload`` are populated.

Extra columns are ignored, null headers are treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import eager_shuffle_cleanup
from shelfwise.llm.expressions import let
from shelfwise.llm.warc import canonical_url, header
from shelfwise.operators.joins import salted_join_distinct, salted_join
from shelfwise.operators.ranking import with_exclusive_prefix_sum
from shelfwise.storage import materialize, materialize_and_clean_up

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
NON_UPDATABLE_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the not-modified revisits in records with the schema of :func:`shelfwise.llm.warc.parse_records`.

    Returns ``record_id``, ``target_uri``, ``url``, ``warc_date`` and ``outcome``; the matched ``response_id`` and
    ``response_date``; and the resolved ``status``, ``headers`` and ``payload``.
    """
    spark = records.sparkSession
    is_full = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.isnotnull("payload")
        & ~F.col("truncated").eqNullSafe(True)
    )
    payload_key = F.when(is_full, F.unhex(F.sha2("payload", 256)))
    keyed = records.withColumn("payload_key", payload_key)
    with eager_shuffle_cleanup(spark):
        resolved = materialize_and_clean_up(
            spark, lambda: _validate_revisits(_join_responses_as_of(keyed))
        )
    payloads = keyed.filter(is_full).select("payload_key", "payload")
    return salted_join_distinct(resolved, payloads, "payload_key").drop("payload_key")


def _join_responses_as_of(records: DataFrame) -> DataFrame:
    """Left join each revisit to the latest earlier full response, returned in the ``stored`` struct."""
    not_modified = F.col("profile").endswith("/server-not-modified") | (
        F.col("status") == 304
    )
    is_full = F.isnotnull("payload_key")
    is_usable = F.isnotnull("url") & F.isnotnull("warc_date")
    columns = [
        "record_id",
        "warc_date",
        "payload_digest",
        "status",
        "headers",
        "payload_key",
    ]
    relevant = records.filter(
        (F.col("warc_type") == "response")
        | (F.col("warc_type") == "revisit") & not_modified
    )
    url = canonical_url(F.col("target_uri")).alias("url")
    metadata = materialize(
        relevant.select(*columns, "warc_type", "target_uri", "refers_to", url)
    )
    metadata = metadata.filter(
        (is_full & is_usable) | (F.col("warc_type") == "revisit")
    )

    # The version is the running count of full responses per URL. Revisits sort first when timestamps tie.
    order_by = [
        "warc_date",
        is_full,
        "record_id",
        "payload_key",
        F.xxhash64("headers", "payload_digest"),
    ]
    running_counts = with_exclusive_prefix_sum(
        metadata, order_by, ["url"], is_full.cast("int")
    )
    versions = materialize(
        running_counts.withColumn("version", F.col("before") + is_full.cast("int"))
    )
    responses = versions.filter(is_full).select(
        "url", "version", F.struct(*columns).alias("stored")
    )
    return salted_join(
        versions.filter(~is_full).withColumn("usable", is_usable),
        responses,
        ["url", "version"],
        "left",
    )


def _validate_revisits(joined: DataFrame) -> DataFrame:
    outcome = (
        F.when(~F.col("usable"), "unusable")
        .when(F.isnull("stored"), "no_earlier_response")
        .otherwise(let(_build_validation_checks(), _validation_outcome))
    )
    resolved_cols = {
        "status": F.col("stored.status"),
        "headers": _merge_headers(),
        "payload_key": F.col("stored.payload_key"),
    }
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "target_uri",
        "url",
        "warc_date",
        "outcome",
        F.col("stored.record_id").alias("response_id"),
        F.col("stored.warc_date").alias("response_date"),
        *(
            F.when(F.col("outcome") == "resolved", value).alias(name)
            for name, value in resolved_cols.items()
        ),
    )


def _build_validation_checks() -> Column:
    """Build an array with the result of each check that applies to a revisit and its stored response."""
    (etag, stored_etag), (modified, stored_modified) = (
        (header(F.col("headers"), name), header(F.col("stored.headers"), name))
        for name in ("etag", "last-modified")
    )
    # A strong ETag only matches the same strong ETag; a weak one matches either form. ETag overrides Last-Modified.
    same_etag = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        F.concat(F.lit("W/"), stored_etag)
    )
    validators_match = (
        F.when(etag.isNotNull(), same_etag)
        .when(modified.isNotNull(), modified.eqNullSafe(stored_modified))
        .when(stored_etag.isNull() & stored_modified.isNull(), True)
    )
    digest = F.lower("payload_digest")
    stored_digest = F.lower("stored.payload_digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    same_record = F.col("refers_to") == F.col("stored.record_id")
    return F.array_compact(
        F.array(
            validators_match,
            F.when(same_algorithm, digest == stored_digest),
            same_record,
        )
    )


def _validation_outcome(checks: Column) -> Column:
    outcome = F.when(F.array_contains(checks, False), "mismatch").otherwise("resolved")
    return F.when(F.size(checks) == 0, "unvalidated").otherwise(outcome)


def _merge_headers() -> Column:
    """Return the stored headers that the revisit does not override, followed by the revisit's updatable headers."""
    revisit, stored = (
        F.coalesce(name, F.array()) for name in ("headers", "stored.headers")
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                headers, lambda h: ~F.array_contains(excluded, F.lower(h["name"]))
            ),
        )

    connection = F.array_join(
        F.filter(revisit, lambda field: F.lower(field["name"]) == "connection")[
            "value"
        ],
        ",",
    )
    updates = drop_headers(
        revisit,
        F.concat(
            F.lit(NON_UPDATABLE_HEADERS), F.split(F.lower(connection), r"\s*,\s*")
        ),
    )
    return let(
        updates,
        lambda new: F.concat(
            drop_headers(stored, F.transform(new, lambda h: F.lower(h["name"]))), new
        ),
    )
