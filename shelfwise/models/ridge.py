"""Ridge regression on wide sparse vectors, using the preconditioned conjugate gradient method.

MLlib rescales every feature to unit variance before solving. With many rare terms and a uniform penalty, that
makes the problem so ill-conditioned that it needs over a hundred passes, whereas this solver needs about ten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.storage import materialize


def solve(
    examples: DataFrame, num_features: int, penalty: float, tolerance: float = 0.01
) -> np.ndarray:
    """Fit ridge weights that predict ``target`` from sparse ``features``, to a relative ``tolerance``."""
    features = F.unwrap_udt("features")
    rows = materialize(
        examples.select(
            features["indices"].alias("index"),
            features["values"].alias("value"),
            "target",
        )
    )
    entries = rows.select(F.inline(F.arrays_zip("index", "value")), "target")
    residual = _sum_to_dense_vector(
        entries.select("index", F.col("value") * F.col("target")), num_features
    )
    diagonal = (
        _sum_to_dense_vector(
            entries.select("index", F.col("value") * F.col("value")), num_features
        )
        + penalty
    )

    weights = np.zeros(num_features)
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > tolerance**2 * initial_sq_norm:
        partial_products = rows.mapInArrow(
            _make_gram_product_mapper(direction), "index bigint, value double"
        )
        matvec = (
            _sum_to_dense_vector(partial_products, num_features) + penalty * direction
        )
        step_size = sq_norm / (direction @ matvec)
        weights = weights + step_size * direction
        residual = residual - step_size * matvec
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return weights


def _make_gram_product_mapper(
    vector: np.ndarray,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that computes ``X.T @ X @ vector`` for a partition's feature matrix ``X``."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        result = np.zeros(len(vector))
        for batch in batches:
            indices, values = (
                batch[name].flatten().to_numpy() for name in ("index", "value")
            )
            rows = np.repeat(np.arange(len(batch)), batch["index"].value_lengths())
            result += np.bincount(
                indices,
                values * np.bincount(rows, values * vector[indices])[rows],
                len(vector),
            )
        yield pa.record_batch(
            {"index": np.flatnonzero(result), "value": result[result != 0]}
        )

    return multiply_partition


def _sum_to_dense_vector(entries: DataFrame, num_features: int) -> np.ndarray:
    """Sum (index, value) rows into a dense vector. Collects at most ``num_features`` rows to the driver."""
    indices, values = (
        entries.toDF("index", "value").groupBy("index").sum("value").toArrow().columns
    )
    return np.bincount(indices.to_numpy(), values.to_numpy(), num_features)
