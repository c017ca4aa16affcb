"""DuckDB SQL equivalents of the queries in :mod:`shelfwise.plans.preparation`."""

from shelfwise.plans.shared_sql import (
    CATALOGUED,
    FILLED_LENGTH,
    LENGTH,
    LISTING_OBSERVATIONS,
    COMPLETE_REVIEW_OBSERVATIONS,
)

PROJECT_REVIEWS = "SELECT review_id, asin, review_text FROM reviews"

FILL_NULL_TEXT = """
SELECT review_id, coalesce(asin, '') AS asin, coalesce(review_text, '') AS review_text FROM reviews
"""

FILTER_COMPLETE_REVIEWS = f"{PROJECT_REVIEWS} WHERE review_text IS NOT NULL"

DROP_INCOMPLETE_PRODUCTS = (
    "SELECT asin, price FROM products WHERE asin IS NOT NULL AND price IS NOT NULL"
)

CLEAN_PRICES = """
SELECT * FROM (SELECT asin, try_cast(price AS FLOAT) AS price FROM products)
WHERE asin IS NOT NULL AND isfinite(price) AND price > 0
"""

CATALOGUED_REVIEWS = f"WITH {CATALOGUED} SELECT * FROM catalogued"

JOIN_REVIEWS_PRODUCTS = f"""
SELECT review_id, asin, title, price, review_text, {LENGTH}::INTEGER AS review_length
FROM reviews JOIN products USING (asin)
WHERE review_text IS NOT NULL AND price IS NOT NULL
"""

CONCAT_REVIEWS = f"""
WITH {CATALOGUED}
SELECT asin, ((position - 1) // 1000 + 1)::INTEGER AS piece, count(*) AS reviews,
       string_agg(review_text, ' ' ORDER BY review_id) AS text
FROM (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY review_id) AS position FROM catalogued)
GROUP BY 1, 2
"""

REVIEW_LENGTH = (
    f"SELECT review_id, asin, {FILLED_LENGTH}::INTEGER AS review_length FROM reviews"
)

AVG_REVIEW_LENGTH = f"""
SELECT coalesce(asin, '') AS asin, count(*) AS reviews, avg({FILLED_LENGTH}) AS avg_length
FROM reviews GROUP BY 1
"""

JOIN_PRICE_LENGTH = f"WITH {LISTING_OBSERVATIONS} SELECT asin, x::FLOAT AS price, y AS avg_length FROM listing_points"

AVG_LENGTH_BY_PRICE = f"WITH {COMPLETE_REVIEW_OBSERVATIONS} SELECT asin, x AS price, y AS avg_length FROM written_points"
