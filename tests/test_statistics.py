"""Tests for correlation edge cases, bootstrap intervals, regression and debiased ratings."""

import math
from statistics import fmean

import numpy as np
import pytest

from shelfwise.functions import stats
from shelfwise.operators import correlation, robustness
from shelfwise.plans.correlation import (
    corr_bootstrap_interval,
    review_length_regression,
)
from shelfwise.plans.reviews import debiased_book_ratings
from shelfwise.storage import create_small_dataframe
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows


def create_points_df(spark, points):
    columns = {
        "asin": [f"B{i}" for i in range(len(points))],
        "price": [float(x) for x, _ in points],
        "avg_length": [float(y) for _, y in points],
    }
    return create_small_dataframe(
        spark, columns, "asin string, price double, avg_length double"
    )


def priced_books(data_dir):
    """Return (minimum price, mean review length, reviews) for each reviewed book with a valid price."""
    products = [
        p for p in brute_force.table(data_dir, "products") if p["asin"] is not None
    ]
    prices = brute_force.group_by_key(
        (p["asin"], p["price"]) for p in products if 0 < (p["price"] or 0) < math.inf
    )
    reviews = brute_force.group_by_key(
        (review["asin"], review) for review in brute_force.table(data_dir, "reviews")
    )
    return [
        (
            min(prices[asin]),
            fmean(brute_force.length(review["review_text"]) for review in book_reviews),
            book_reviews,
        )
        for asin, book_reviews in reviews.items()
        if asin in prices
    ]


def test_correlation_from_known_sums(spark):
    # Precomputed sums of price and review length for 57,156 books with a known correlation.
    sums = (
        221364.0700000272,
        5787234.967057779,
        2.3438528029087618e7,
        4105045.0819000844,
        8.065201143575892e8,
    )
    sums_df = spark.createDataFrame([(57156, *sums)], ["n", *stats.SUM_COLUMNS])
    assert sums_df.select(stats.pearson_from_sums()).first()[0] == pytest.approx(
        0.03828714598766705, abs=1e-12
    )


@pytest.mark.parametrize(
    "points",
    [[], [(1, 2)], [(0.1, y) for y in range(23)], [(x, 0.7) for x in range(23)]],
)
def test_undefined_correlation_is_null(spark, points):
    result = correlation.moments(create_points_df(spark, points)).first()
    assert (result.n, result.r, result.r_from_sums) == (len(points), None, None)


def test_correlation_is_numerically_stable_with_large_mean(spark):
    points = [(1, 1.5), (2, 4), (4, 3)]
    shifted_df = create_points_df(spark, [(x + 1e9, y) for x, y in points])
    assert correlation.correlate(shifted_df).first().r == pytest.approx(
        brute_force.pearson(points), abs=1e-6
    )


@pytest.mark.parametrize(
    "points",
    [
        pytest.param(
            [(0.1, 1), (0.1, 5), (0.1, 2), (7.3, 9)], id="one book makes the price vary"
        ),
        pytest.param(
            [(1, 1), (2, 5), (3, 2), (2.5, 2), (1e12, 9)],
            id="one book holds all the variance",
        ),
        pytest.param([(1, 1), (2, 5)], id="too few books"),
    ],
)
def test_leave_one_out_correlation(spark, points):
    leave_one_out = (
        (f"B{i}", brute_force.pearson(points[:i] + points[i + 1 :]))
        for i in range(len(points))
    )
    result = robustness.find_influential_books(create_points_df(spark, points)).select(
        "asin", "r_without"
    )
    assert_same_rows(result, [(asin, r) for asin, r in leave_one_out if r is not None])


def test_bootstrap_matches_numpy_resampling_and_is_deterministic(spark, sample_dir):
    points = np.array(
        [(price, length) for price, length, _ in priced_books(sample_dir)]
    )
    resample_indices = np.random.default_rng(0).integers(
        len(points), size=(4000, len(points))
    )
    estimates = np.array(
        [np.corrcoef(points[indices].T)[0, 1] for indices in resample_indices]
    )
    result = corr_bootstrap_interval(spark, sample_dir).first()
    assert (result.n, result.r) == (
        len(points),
        pytest.approx(np.corrcoef(points.T)[0, 1]),
    )
    assert result.std_error == pytest.approx(estimates.std(), rel=0.15)
    assert [result.low, result.high] == pytest.approx(
        np.percentile(estimates, [2.5, 97.5]), abs=estimates.std() / 2
    )
    assert corr_bootstrap_interval(spark, sample_dir).first() == result


def test_bootstrap_returns_nulls_for_undefined_correlation(spark):
    constant_price_df = create_points_df(spark, [(1, 2), (1, 3)])
    assert collect_rows(robustness.compute_bootstrap_interval(constant_price_df)) == [
        (2, None, None, None, None)
    ]


def test_regression_matches_numpy(spark, data_dir):
    rows = []
    for price, length, reviews in priced_books(data_dir):
        if ratings := [
            review["overall"] for review in reviews if review["overall"] in range(1, 6)
        ]:
            rows.append((1, price, fmean(ratings), math.log(len(reviews)), length))
    expected = []
    if len(rows) >= 5:
        design = np.array(rows)[:, :-1]
        target = np.array(rows)[:, -1]
        coefficients, rss, *_ = np.linalg.lstsq(design, target)
        std_errors = np.sqrt(
            rss / (len(rows) - 4) * np.diag(np.linalg.inv(design.T @ design))
        )
        features = ("intercept", "price", "mean_rating", "log_reviews")
        expected = [
            (*entry, len(rows)) for entry in zip(features, coefficients, std_errors)
        ]
    assert_same_rows(review_length_regression(spark, data_dir), expected)


@pytest.mark.parametrize("second_feature", ["0.3D", "0.1D * id + 7"])
def test_rank_deficient_regression_returns_no_rows(spark, second_feature):
    df = spark.range(20).selectExpr("id AS a", f"{second_feature} AS b", "id * id AS y")
    assert robustness.fit_ols(df, ["a", "b"], "y").isEmpty()


def test_debiased_ratings(spark, data_dir):
    rows = [
        (r["asin"], r["reviewer_id"], r["overall"])
        for r in brute_force.table(data_dir, "reviews")
    ]
    rows = [row for row in rows if None not in row and 1 <= row[2] <= 5]
    mean = fmean([rating for _, _, rating in rows] or [0])

    def fit_biases(residuals):
        return {
            key: sum(values) / (len(values) + 5)
            for key, values in brute_force.group_by_key(residuals).items()
        }

    reviewer_bias = {}
    for _ in range(10):
        book_bias = fit_biases(
            (asin, rating - mean - reviewer_bias.get(reviewer, 0))
            for asin, reviewer, rating in rows
        )
        reviewer_bias = fit_biases(
            (reviewer, rating - mean - book_bias[asin])
            for asin, reviewer, rating in rows
        )
    book_ratings = brute_force.group_by_key((asin, rating) for asin, _, rating in rows)
    expected = [
        (asin, len(ratings), fmean(ratings), mean + book_bias[asin])
        for asin, ratings in book_ratings.items()
    ]
    assert_same_rows(debiased_book_ratings(spark, data_dir), expected)
