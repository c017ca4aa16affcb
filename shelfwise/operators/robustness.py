"""Robustness checks for the price correlation: influential books, sampling error and confounders."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import stats
from shelfwise.operators.correlation import correlate
from shelfwise.operators.ranking import descending_score_key, top_rows
from shelfwise.storage import materialize, create_small_dataframe, spread

# P(X <= k) for a Poisson variable with mean 1; the tail beyond the last entry is below 1e-10.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))

# Features whose correlation matrix has an eigenvalue below this count as linearly dependent.
_COLLINEARITY_TOLERANCE = 1e-12


def find_influential_books(priced_books: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` books whose removal changes the correlation most, with ``r`` and leave-one-out ``r_without``.

    Each book's contribution is subtracted from the centred sums, so all books are evaluated in one pass. This
    loses precision when one book accounts for nearly all of a variance. That requires an extreme value, so
    the correlation is recomputed directly for the books with the minimum and maximum price and length.
    """
    points = materialize(priced_books.select("asin", "price", "avg_length"))
    x, y = F.col("price"), F.col("avg_length")
    summary = points.agg(
        F.count("*").alias("n"),
        stats.pearson(x, y).alias("r"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.covar_pop(x, y).alias("covariance"),
        F.array(
            *(
                agg_fn("asin", column)
                for agg_fn in (F.min_by, F.max_by)
                for column in (x, y)
            )
        ).alias("extremes"),
    ).first()

    r_without = F.lit(None).cast("double")
    if summary.r is not None and summary.n > 2:
        dx = x - summary.mean_x
        dy = y - summary.mean_y
        n_remaining = summary.n - 1
        r_without = F.try_divide(
            summary.covariance - dx * dy / n_remaining,
            F.sqrt(summary.var_x - dx * dx / n_remaining)
            * F.sqrt(summary.var_y - dy * dy / n_remaining),
        )
        recomputed = points.agg(
            *(
                stats.pearson(F.when(F.col("asin") != asin, x), y)
                for asin in summary.extremes
            )
        )
        for asin, r in zip(summary.extremes, recomputed.first()):
            r_without = F.when(F.col("asin") == asin, F.lit(r)).otherwise(r_without)

    leave_one_out = points.withColumns(
        {"r": F.lit(summary.r).cast("double"), "r_without": r_without}
    )
    influence_key = descending_score_key(
        F.abs(F.col("r") - F.col("r_without")), decimals=12
    )
    return top_rows(
        leave_one_out.dropna(subset=["r_without"]), k, influence_key, "asin"
    )


def compute_bootstrap_interval(
    priced_books: DataFrame, resamples: int = 400, confidence: float = 0.95
) -> DataFrame:
    """Return one row with ``n``, ``r``, the bootstrap ``std_error`` and the percentile interval ``low`` to ``high``.

    Uses the Poisson bootstrap: each book appears in each resample a Poisson(1) number of times, drawn
    from a hash of its asin. Sampling is deterministic and needs no coordination between tasks, and only one
    row of moments per resample and task is shuffled.
    """
    points = materialize(priced_books.select("asin", "price", "avg_length"))
    resampled = (
        spread(points, "asin")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("chance", stats.uniform("asin", "resample"))
        .withColumn(
            "copy",
            F.explode(
                F.array_repeat(F.lit(True), _poisson_inverse_cdf(F.col("chance")))
            ),
        )
    )
    # Round away floating-point differences caused by the merge order of partial aggregates.
    estimates = resampled.groupBy("resample").agg(
        F.round(stats.pearson("price", "avg_length"), 10).alias("r")
    )
    tail_probability = (1 - confidence) / 2
    interval = estimates.agg(
        F.round(F.stddev_samp("r"), 10).alias("std_error"),
        F.percentile("r", tail_probability).alias("low"),
        F.percentile("r", 1 - tail_probability).alias("high"),
    )
    point_estimate = (
        correlate(points).select(F.struct("n", F.round("r", 13).alias("r"))).scalar()
    )
    return interval.withColumn("whole", point_estimate).select(
        "whole.*", *interval.columns
    )


def fit_length_regression(priced_books: DataFrame) -> DataFrame:
    """Regress each book's mean review length on price, controlling for rating and popularity."""
    rated_books = priced_books.filter(F.col("mean_rating").isNotNull()).withColumn(
        "log_reviews", F.log("reviews")
    )
    return fit_ols(rated_books, ["price", "mean_rating", "log_reviews"], "avg_length")


def fit_ols(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Fit OLS and return the ``coefficient`` and classical ``std_error`` of the intercept and each feature.

    Spark aggregates the means and covariances in one pass, and the driver solves the normal equations, one per
    feature. The result is empty if the fit is not unique or has no residual degrees of freedom.
    """
    variables = [*features, target]
    summary = df.agg(
        F.count("*").alias("n"),
        F.array(*(F.min(name) < F.max(name) for name in features)).alias("varies"),
        F.array(*(F.avg(name) for name in variables)).alias("means"),
        F.array(
            *(F.array(*(F.covar_pop(a, b) for b in variables)) for a in variables)
        ).alias("covariances"),
    ).first()

    coefficients = std_errors = np.empty(0)
    if summary.n > len(variables) and all(summary.varies):
        coefficients, std_errors = _solve_normal_equations(
            summary.n, np.array(summary.means), np.array(summary.covariances)
        )
    columns = {
        "feature": ["intercept", *features][: len(coefficients)],
        "coefficient": coefficients,
        "std_error": std_errors,
        "n": [summary.n] * len(coefficients),
    }
    return create_small_dataframe(
        df.sparkSession,
        columns,
        "feature string, coefficient double, std_error double, n bigint",
    )


def _solve_normal_equations(
    n: int, means: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients and standard errors, intercept first. The target must be last in the input moments."""
    std_devs = np.sqrt(np.diag(covariances)[:-1])
    scale = np.outer(std_devs, std_devs)
    correlations = covariances[:-1, :-1] / scale
    if (
        not np.isfinite(correlations).all()
        or np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE
    ):
        return np.empty(0), np.empty(0)

    inverse_cov = np.linalg.inv(correlations) / scale
    feature_means = means[:-1]
    target_cov = covariances[:-1, -1]
    slopes = inverse_cov @ target_cov
    scaled_mse = max(covariances[-1, -1] - slopes @ target_cov, 0.0) / (n - len(means))
    variances = scaled_mse * np.array(
        [1 + feature_means @ inverse_cov @ feature_means, *np.diag(inverse_cov)]
    )
    return np.array([means[-1] - slopes @ feature_means, *slopes]), np.sqrt(variances)


def _poisson_inverse_cdf(probability: Column) -> Column:
    count = F.when(probability <= _POISSON_CDF[0], 0)
    for k, bound in enumerate(_POISSON_CDF[1:], start=1):
        count = count.when(probability <= bound, k)
    return count.otherwise(len(_POISSON_CDF))
