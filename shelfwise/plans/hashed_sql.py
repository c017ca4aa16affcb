"""DuckDB SQL equivalents of the :mod:`shelfwise.plans.hashed` queries that do not hash (DuckDB lacks MurmurHash3)."""

from shelfwise.plans.shared_sql import CATALOGUED

TOKENIZE_WHITESPACE = rf"""
WITH {CATALOGUED}, spaced AS (
    SELECT *, rtrim(regexp_replace(lower(review_text), '[\t\n\v\f\r]', ' ', 'g'), ' ') AS kept FROM catalogued
)
SELECT review_id, asin, CASE WHEN kept = '' AND review_text <> '' THEN [] ELSE string_split(kept, ' ') END AS tokens
FROM spaced
"""
