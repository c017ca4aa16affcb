"""Pearson correlation, computed directly or from sums that can be stored and merged.

Spark's built-in ``corr`` raises on a constant column in ANSI mode. These functions return null when the
correlation is undefined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_COLUMNS = ("sum_x", "sum_y", "sum_xy", "sum_xx", "sum_yy")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return a numerically stable correlation aggregate over rows where both values are non-null."""
    x, y = _mask_incomplete_pair(x, y)
    # Rounding error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary,
        _clamp_correlation(
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        ),
    )


def moments(x: Column | str, y: Column | str) -> list[Column]:
    """Return aggregates for ``n``, the :data:`SUM_COLUMNS` (0 for empty input) and each variable's min and max."""
    x, y = _mask_incomplete_pair(x, y)
    return _build_moment_aggregates(
        F.count(x), [x, y, x * y, x * x, y * y], (x, x), (y, y)
    )


def merge_moments() -> list[Column]:
    """Return aggregates that merge rows of :func:`moments` into one row with the same columns."""
    count = F.coalesce(F.sum("n"), F.lit(0))
    return _build_moment_aggregates(
        count,
        [F.col(name) for name in SUM_COLUMNS],
        ("min_x", "max_x"),
        ("min_y", "max_y"),
    )


def pearson_from_sums() -> Column:
    """Compute the correlation from ``n`` and the :data:`SUM_COLUMNS`.

    Loses precision when a variable's mean is much larger in magnitude than its standard deviation.
    """
    n, x, y, xy, xx, yy = (F.col(name) for name in ("n", *SUM_COLUMNS))
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    r = F.try_divide(n * xy - x * y, F.sqrt(scaled_var_x) * F.sqrt(scaled_var_y))
    return F.when((scaled_var_x > 0) & (scaled_var_y > 0), _clamp_correlation(r))


def pearson_from_moments() -> Column:
    """Apply :func:`pearson_from_sums` to a row of :func:`moments`, returning null if either variable is constant."""
    both_vary = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    return F.when(both_vary, pearson_from_sums())


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a pseudo-random number strictly between 0 and 1 that is deterministic across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(2**52)


def _mask_incomplete_pair(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    x, y = (
        (F.col(value) if isinstance(value, str) else value).cast("double")
        for value in (x, y)
    )
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)


def _build_moment_aggregates(
    count: Column, addends: list[Column], x_range: tuple, y_range: tuple
) -> list[Column]:
    return [
        count.alias("n"),
        *(
            F.coalesce(F.sum(addend), F.lit(0.0)).alias(name)
            for name, addend in zip(SUM_COLUMNS, addends)
        ),
        F.min(x_range[0]).alias("min_x"),
        F.max(x_range[1]).alias("max_x"),
        F.min(y_range[0]).alias("min_y"),
        F.max(y_range[1]).alias("max_y"),
    ]


def _clamp_correlation(r: Column) -> Column:
    return F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
