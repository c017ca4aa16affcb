"""Column expressions for listing prices, categories and sales ranks."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_SEPARATOR = " > "


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_valid_price(price: Column) -> Column:
    """Check that a price is finite and positive."""
    return (price > 0) & (price < math.inf)


def lowest_price(price_col: str = "price") -> Column:
    """Return the minimum valid price in a group, or null if there is none."""
    return F.min(F.when(is_valid_price(F.col(price_col)), F.col(price_col)))


def valid_category_paths(categories_col: str = "categories") -> Column:
    """Return the category paths that are non-empty and contain no nulls."""
    return F.filter(
        categories_col,
        lambda path: (F.size(path) > 0) & F.forall(path, lambda name: name.isNotNull()),
    )


def format_category_path(path: Column | str) -> Column:
    """Join a category path into a single string, root first."""
    return F.array_join(path, CATEGORY_SEPARATOR)


def genre(categories_col: str = "categories") -> Column:
    """Return the second element of the first category path, as in Books > *genre* > subcategory."""
    return F.get(F.get(categories_col, 0), 1)


def best_rank(sales_rank_col: str = "sales_rank") -> Column:
    """Return the minimum sales rank across all store categories."""
    return F.array_min(F.map_values(sales_rank_col))
