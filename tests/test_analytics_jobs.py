"""Tests that the end-to-end jobs match a pure Python reference implementation on the same raw records."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from shelfwise.jobs import analytics
from shelfwise.models.hashed_tfidf import explode_buckets
from shelfwise.operators.tfidf import Corpus
from shelfwise.plans import end_to_end
from tests import brute_force
from tests.compare import assert_same_rows


def listing_points(reviews, products):
    lengths = brute_force.group_by_key(
        (r["asin"] or "", brute_force.length(r["review_text"])) for r in reviews
    )
    prices = [
        (p["asin"], float(np.float32(p["price"])))
        for p in products
        if p["price"] is not None
    ]
    return [
        (price, fmean(lengths[asin]))
        for asin, price in prices
        if asin in lengths and 0 < price < math.inf
    ]


def compute_expected_summary(data_dir):
    reviews = brute_force.read_delivered_reviews(data_dir)
    products = brute_force.read_delivered_products(data_dir)
    points = listing_points(
        [review for review in reviews if review["asin"] is not None], products
    )
    scores = brute_force.tfidf(reviews)
    totals = (
        len({score[0] for score in scores}),
        len(scores),
        math.fsum(score[-1] for score in scores),
    )
    return (
        len(reviews),
        len(products),
        len(points),
        brute_force.pearson(points),
        *totals,
    )


def test_price_length_correlation_job(spark, data_dir):
    points = listing_points(
        brute_force.read_delivered_reviews(data_dir),
        brute_force.read_delivered_products(data_dir),
    )
    expected = [(len(points), brute_force.pearson(points))]
    assert_same_rows(end_to_end.price_length_correlation_job(spark, data_dir), expected)


def test_complete_review_correlation_job_reports_agreement(spark, data_dir, caplog):
    complete_reviews = [
        review
        for review in brute_force.read_delivered_reviews(data_dir)
        if review["review_text"] and review["asin"]
    ]
    lengths = brute_force.group_by_key(
        (review["asin"], brute_force.length(review["review_text"]))
        for review in complete_reviews
    )
    prices = {
        (p["asin"], p["price"])
        for p in brute_force.read_delivered_products(data_dir)
        if p["price"] is not None
    }
    points = [
        (price, fmean(lengths[asin]))
        for asin, price in prices
        if asin in lengths and math.isfinite(price)
    ]
    x, y = np.array(points).reshape(-1, 2).T
    sums = [float(values.sum()) for values in (x, y, x * y, x * x, y * y)]
    r = brute_force.pearson(points)
    with caplog.at_level("INFO", "shelfwise"):
        assert_same_rows(
            end_to_end.complete_review_correlation_job(spark, data_dir),
            [(len(points), *sums, r, r)],
        )
    assert "agrees=True" in caplog.text


def test_book_tfidf_job(spark, data_dir):
    expected = brute_force.tfidf(brute_force.read_delivered_reviews(data_dir))
    assert_same_rows(end_to_end.book_tfidf_job(spark, data_dir), expected)


def test_tfidf_job_publishes_three_reports(spark, made_up_dir, tmp_path):
    reviews = brute_force.read_delivered_reviews(made_up_dir)
    counts = Counter(
        (review["asin"], term)
        for review in reviews
        for term in brute_force.terms(review["review_text"])
    )
    sort_keys = {
        "top_term_counts": lambda score: (-counts[score[:2]], *score[:2]),
        "top_idf": lambda score: (score[3], score[1], score[0]),
        "top_tfidf": lambda score: (-round(score[5], 9), *score[:2]),
    }
    warehouse = analytics.book_tfidf(spark, made_up_dir, str(tmp_path))
    for report, sort_key in sort_keys.items():
        top_scores = enumerate(sorted(brute_force.tfidf(reviews), key=sort_key)[:20], 1)
        assert_same_rows(
            warehouse.read(report).select("place", "asin", "term"),
            [(rank, *score[:2]) for rank, score in top_scores],
        )


def test_hashed_tfidf_job_writes_tokens_and_reusable_model(
    spark, made_up_dir, tmp_path
):
    source_tables = brute_force.read_delivered_reviews(
        made_up_dir
    ), brute_force.read_delivered_products(made_up_dir)
    corpus = brute_force.catalogued(*source_tables)
    training_output = analytics.hashed_tfidf(
        spark, made_up_dir, str(tmp_path / "fitted")
    )
    tokens = [
        (review["review_id"], brute_force.tokens(review["review_text"]))
        for review in corpus
    ]
    assert_same_rows(
        training_output.read("review_vectors").select("review_id", "tokens"), tokens
    )

    (tmp_path / "new.csv").write_text("reviewText,asin,\nA new plot,B,7\n")
    model_dir = training_output.folder("hashed_model")
    scoring_output = analytics.score_delivery(
        spark, model_dir, str(tmp_path / "new.csv"), str(tmp_path / "scored")
    )
    expected = brute_force.compute_hashed_tfidf(
        corpus, [{"review_id": 7, "review_text": "A new plot"}], ("review_id",)
    )
    assert_same_rows(
        explode_buckets(scoring_output.read("review_vectors"), "review_id"), expected
    )


def test_score_review_delivery(spark, data_dir):
    corpus = brute_force.catalogued(
        brute_force.table(data_dir, "reviews"), brute_force.table(data_dir, "products")
    )
    reviews_with_text = [
        review
        for review in brute_force.read_delivered_reviews(data_dir)
        if review["review_text"]
    ]
    expected = brute_force.compute_hashed_tfidf(
        corpus, reviews_with_text, ("review_id", "asin")
    )
    assert_same_rows(end_to_end.score_review_delivery(spark, data_dir), expected)


@pytest.mark.usefixtures("either_join")
def test_hashed_tfidf_job(spark, data_dir):
    corpus = brute_force.catalogued(
        brute_force.read_delivered_reviews(data_dir),
        brute_force.read_delivered_products(data_dir),
    )
    expected = brute_force.compute_hashed_tfidf(corpus, corpus, ("review_id", "asin"))
    assert_same_rows(end_to_end.hashed_tfidf_job(spark, data_dir), expected)


def test_uninterrupted_run_returns_expected_summary(spark, data_dir):
    assert_same_rows(
        end_to_end.resumable_analytics_run(spark, data_dir),
        [compute_expected_summary(data_dir)],
    )
