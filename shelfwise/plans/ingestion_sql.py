"""DuckDB SQL equivalents of the queries in :mod:`shelfwise.plans.ingestion`, except those that parse raw text."""

from shelfwise.plans.shared_sql import LENGTH, PRICES, RATING, SCORES

PUBLISH_BOOK_PAGES = f"""
WITH {SCORES}, {PRICES}, figures AS (
    SELECT asin, count(*) AS reviews, avg({RATING}) AS mean_rating, avg({LENGTH}) AS avg_length
    FROM reviews GROUP BY asin
), tags AS (
    SELECT asin, array_to_string(list(term ORDER BY round(tfidf, 9) DESC, term)[:10], ' ') AS keywords
    FROM scores WHERE tfidf > 0 GROUP BY asin
)
SELECT asin, x AS price, coalesce(figures.reviews, 0) AS reviews, mean_rating, avg_length, keywords
FROM (SELECT DISTINCT asin FROM products WHERE asin IS NOT NULL)
LEFT JOIN prices USING (asin) LEFT JOIN figures USING (asin) LEFT JOIN tags USING (asin)
"""
