"""Check that approximate aggregates are within tolerance of the exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone

import pytest

from shelfwise.operators import sketches
from shelfwise.plans import estimates
from tests import brute_force
from tests.compare import collect_rows


def test_approx_reviewers_per_category(spark, data_dir):
    categories_by_asin = brute_force.group_by_key(
        (product["asin"], " > ".join(path))
        for product in brute_force.table(data_dir, "products")
        for path in product["categories"] or []
        if product["asin"] is not None and path and None not in path
    )
    reviewers = brute_force.group_by_key(
        ((category, period), review["reviewer_id"])
        for review in brute_force.table(data_dir, "reviews")
        if None not in (review["reviewer_id"], review["unix_review_time"])
        for category in categories_by_asin.get(review["asin"], [])
        for period in (
            "all",
            str(datetime.fromtimestamp(review["unix_review_time"], timezone.utc).year),
        )
    )
    result = {
        row[:2]: row[2]
        for row in collect_rows(
            estimates.approx_reviewers_per_category(spark, data_dir)
        )
    }
    assert result == pytest.approx(
        {key: len(set(ids)) for key, ids in reviewers.items()}, rel=0.05
    )


def test_approx_document_frequency(spark, data_dir):
    scores = brute_force.tfidf(brute_force.table(data_dir, "reviews"))
    num_books = len({score[0] for score in scores})
    result = collect_rows(estimates.approx_document_frequency(spark, data_dir))
    assert {row[0]: row[2] for row in result} == pytest.approx(
        {score[1]: score[3] for score in scores}, rel=0.05
    )
    for _, n_docs, docs_with_term, idf in result:
        assert 1 <= docs_with_term <= n_docs == num_books
        assert math.isclose(idf, math.log(n_docs / docs_with_term))


def test_approx_document_frequency_in_sketch_estimation_mode(spark):
    reviews_df = spark.range(60_000).selectExpr(
        "string(id) AS asin", "concat('all third', id % 3) AS review_text"
    )
    result = dict(
        collect_rows(
            sketches.document_frequency(reviews_df).select("term", "docs_with_term")
        )
    )
    assert result == pytest.approx(
        {"all": 60_000, "third0": 20_000, "third1": 20_000, "third2": 20_000}, rel=0.04
    )
    assert result["all"] <= 60_000


def test_approx_length_quantiles(spark, data_dir):
    lengths_by_rating = brute_force.group_by_key(
        (review["overall"], brute_force.length(review["review_text"]))
        for review in brute_force.table(data_dir, "reviews")
        if review["review_text"] is not None and review["overall"] in range(1, 6)
    )
    result = sorted(collect_rows(estimates.approx_length_quantiles(spark, data_dir)))
    assert [row[:2] for row in result] == [
        (stars, p) for stars in sorted(lengths_by_rating) for p in sketches.PERCENTILES
    ]
    for stars, percentile, n, length in result:
        lengths = sorted(lengths_by_rating[stars])
        assert n == len(lengths) and length in lengths
        tolerance = 0.001 * n + 1
        assert (
            bisect_left(lengths, length) + 1 - tolerance
            <= n * percentile / 100
            <= bisect_right(lengths, length) + tolerance
        )
