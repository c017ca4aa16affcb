"""Deterministic train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out(id_col: str = "review_id") -> Column:
    """Flag every fifth id as held out. The split is stateless, so assignments stay stable as the data grows."""
    return F.col(id_col) % NUM_FOLDS == 0
