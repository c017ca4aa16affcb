"""DuckDB SQL for the final results of :mod:`shelfwise.plans.streams`, except queries that parse or hash text."""

from shelfwise.plans.shared_sql import (
    CURRENT_REVIEWS,
    DATE,
    FILLED_LENGTH,
    LISTING_OBSERVATIONS,
    RATING,
    SCORES,
    R,
)

_BOOK_METRICS = f"count(*) AS reviews, avg({RATING}) AS mean_rating, avg({FILLED_LENGTH}) AS avg_length"

STREAM_PRICE_LENGTH_CORRELATION = f"""
WITH {LISTING_OBSERVATIONS}
SELECT (SELECT count(*) FROM reviews) AS reviews_seen, count(*) AS n, {R} AS r FROM listing_points
"""

STREAM_DOCUMENT_FREQUENCY = f"""
WITH {SCORES}
SELECT term, sum(occurrences)::BIGINT AS occurrences, docs_with_term, idf
FROM scores GROUP BY term, docs_with_term, idf
"""

STREAM_WEEKLY_BOOK_ACTIVITY = f"""
SELECT asin, date_trunc('week', {DATE})::DATE AS week_start, {_BOOK_METRICS}
FROM reviews WHERE asin IS NOT NULL AND unix_review_time IS NOT NULL GROUP BY 1, 2
"""

STREAM_BOOK_RATINGS = f"""
WITH {CURRENT_REVIEWS} SELECT asin, {_BOOK_METRICS} FROM current_reviews WHERE asin IS NOT NULL GROUP BY asin
"""

STREAM_REVIEWER_STREAKS = """
WITH gaps AS (
    SELECT *, unix_review_time - lag(unix_review_time) OVER (
        PARTITION BY reviewer_id ORDER BY unix_review_time) AS gap
    FROM reviews WHERE reviewer_id IS NOT NULL AND unix_review_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 604800) OVER (PARTITION BY reviewer_id ORDER BY unix_review_time) AS streak
    FROM gaps
)
SELECT reviewer_id, min(unix_review_time) AS first_time, max(unix_review_time) AS last_time,
       count(*) AS reviews, count(DISTINCT asin) AS books
FROM numbered GROUP BY reviewer_id, streak
"""
