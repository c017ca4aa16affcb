"""DuckDB SQL equivalents of the queries in :mod:`shelfwise.plans.merges`, except those that parse raw text."""

from shelfwise.plans.shared_sql import CORPUS_SCORES, CURRENT_REVIEWS

APPLY_REVIEW_CHANGES = f"WITH {CURRENT_REVIEWS} SELECT * FROM current_reviews"

INCREMENTAL_TFIDF = f"""
WITH {CURRENT_REVIEWS}, corpus AS (SELECT * FROM current_reviews), {CORPUS_SCORES}
SELECT asin, term, occurrences, docs_with_term, tfidf FROM scores
"""
