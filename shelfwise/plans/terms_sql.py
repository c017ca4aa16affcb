"""DuckDB SQL equivalents of the queries in :mod:`shelfwise.plans.terms`."""

from shelfwise.plans.shared_sql import CATEGORIES, CORPUS_SCORES, SCORES, TERMS, YEAR

_NORMS = "norms AS (SELECT asin, nullif(sqrt(sum(tfidf * tfidf)), 0) AS norm FROM scores GROUP BY asin)"

TOKENIZE_TERMS = f"SELECT review_id, asin, unnest({TERMS}) AS term FROM reviews"

TERM_COUNTS = f"WITH {SCORES} SELECT asin, term, occurrences FROM counts"

DOCUMENT_COUNT = f"WITH {SCORES} SELECT count(DISTINCT asin) AS n_docs FROM counts"

DOCUMENT_FREQUENCY = f"WITH {SCORES} SELECT term, asin, docs_with_term, idf FROM scores"

TERM_FREQUENCY = (
    f"WITH {SCORES} SELECT asin, term, occurrences, doc_length, tf FROM scores"
)

INVERSE_DOCUMENT_FREQUENCY = (
    f"WITH {SCORES} SELECT DISTINCT term, docs_with_term, n_docs, idf FROM scores"
)

TFIDF = f"WITH {SCORES} SELECT asin, term, tf, docs_with_term, idf, tfidf FROM scores"

TOP_TERM_COUNTS = f"""
WITH {SCORES}
SELECT (row_number() OVER (ORDER BY occurrences DESC, asin, term))::INTEGER AS place,
       asin, term, occurrences, tf
FROM scores QUALIFY place <= 20
"""

TOP_IDF = f"""
WITH {SCORES}
SELECT (row_number() OVER (ORDER BY idf DESC, term, asin))::INTEGER AS place, term, asin, docs_with_term, idf
FROM scores QUALIFY place <= 20
"""

TOP_TFIDF = f"""
WITH {SCORES}
SELECT (row_number() OVER (ORDER BY round(tfidf, 9) DESC, asin, term))::INTEGER AS place,
       asin, term, tf, docs_with_term, idf, tfidf
FROM scores QUALIFY place <= 20
"""

BOOK_KEYWORDS = f"""
WITH {SCORES}
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY round(tfidf, 9) DESC, term))::INTEGER AS place,
       term, tfidf
FROM scores WHERE tfidf > 0 QUALIFY place <= 10
"""

REVIEW_KEYWORDS = f"""
WITH corpus AS (SELECT review_id AS asin, review_text FROM reviews), {CORPUS_SCORES}
SELECT asin AS review_id,
       (row_number() OVER (PARTITION BY asin ORDER BY round(tfidf, 9) DESC, term))::INTEGER AS place,
       term, tfidf
FROM scores QUALIFY place <= 3
"""

CATEGORY_KEYWORDS = f"""
WITH {SCORES}, {CATEGORIES}, sizes AS (
    SELECT category, count(*) AS books FROM book_categories WHERE asin IN (SELECT asin FROM counts) GROUP BY 1
), means AS (
    SELECT category, term, sum(tfidf) / books AS score
    FROM scores JOIN book_categories USING (asin) JOIN sizes USING (category) GROUP BY category, term, books
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, term))::INTEGER AS place,
       term, score
FROM means WHERE score > 0 QUALIFY place <= 20
"""

SEARCH_BOOKS = f"""
WITH {SCORES}, wanted AS (
    SELECT DISTINCT search_id, unnest({TERMS}) AS term
    FROM (SELECT search_id, phrase AS review_text FROM search_phrases)
), matches AS (
    SELECT search_id, asin, sum(tfidf) AS score, count(*)::INTEGER AS matched_terms
    FROM wanted JOIN scores USING (term) GROUP BY search_id, asin
)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, asin))::INTEGER AS place,
       asin, score, matched_terms
FROM matches WHERE score > 0 QUALIFY place <= 10
"""

LINKED_BOOK_SIMILARITY = f"""
WITH {SCORES}, {_NORMS}, links AS (
    SELECT DISTINCT asin, unnest(related.also_bought) AS other_asin FROM products
)
SELECT links.asin, other_asin, count(b.term) AS shared_terms,
       coalesce(sum(a.tfidf * b.tfidf), 0) / (own.norm * other.norm) AS cosine
FROM links
JOIN norms own ON own.asin = links.asin
JOIN norms other ON other.asin = other_asin
JOIN scores a ON a.asin = links.asin
LEFT JOIN scores b ON b.asin = other_asin AND b.term = a.term
WHERE links.asin <> other_asin
GROUP BY links.asin, other_asin, own.norm, other.norm
"""

SIMILAR_BOOKS = f"""
WITH {SCORES}, {_NORMS}, units AS (
    SELECT asin, term, tfidf / norm AS weight FROM scores JOIN norms USING (asin)
)
SELECT a.asin, b.asin AS other_asin, sum(a.weight * b.weight) AS cosine
FROM units a JOIN units b ON a.term = b.term AND a.asin < b.asin
GROUP BY a.asin, b.asin HAVING cosine >= 0.5
"""

PRAISE_AND_BLAME_TERMS = f"""
WITH uses AS (
    SELECT DISTINCT review_id, overall >= 4 AS glowing, unnest({TERMS}) AS term
    FROM reviews WHERE overall IN (1, 2, 4, 5)
)
SELECT term, count(*) FILTER (glowing) AS positive, count(*) FILTER (NOT glowing) AS negative,
       ((positive + 1) / (SELECT count(DISTINCT review_id) + 2 FROM uses WHERE glowing))
       / ((negative + 1) / (SELECT count(DISTINCT review_id) + 2 FROM uses WHERE NOT glowing)) AS lift
FROM uses GROUP BY term HAVING count(*) >= 5
"""

FREQUENT_WORD_PAIRS = f"""
WITH pairs AS (
    SELECT first_term, second_term, count(*) AS occurrences, count(DISTINCT review_id) AS reviews
    FROM (SELECT review_id, unnest({TERMS}) AS first_term, unnest({TERMS}[2:]) AS second_term FROM reviews)
    WHERE second_term IS NOT NULL GROUP BY first_term, second_term
)
SELECT *, occurrences * sum(occurrences) OVER () / sum(occurrences) OVER (PARTITION BY first_term)
          / sum(occurrences) OVER (PARTITION BY second_term) AS lift
FROM pairs QUALIFY occurrences >= 5
"""

RISING_TERMS = f"""
WITH yearly AS (
    SELECT review_year, term, count(DISTINCT review_id) AS reviews
    FROM (SELECT review_id, {YEAR} AS review_year, unnest({TERMS}) AS term FROM reviews) GROUP BY 1, 2
), grown AS (
    SELECT this.*, coalesce(previous.reviews, 0) AS reviews_before,
           (this.reviews + 1) / (reviews_before + 1) AS growth
    FROM yearly this
    LEFT JOIN yearly previous ON previous.term = this.term AND previous.review_year = this.review_year - 1
    WHERE this.review_year - 1 IN (SELECT review_year FROM yearly)
)
SELECT review_year, (row_number() OVER (PARTITION BY review_year ORDER BY growth DESC, term))::INTEGER AS place,
       term, reviews, reviews_before, growth
FROM grown QUALIFY place <= 20
"""

FREQUENT_TERMS = f"""
SELECT term, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_terms
FROM ({TOKENIZE_TERMS}) GROUP BY term QUALIFY occurrences * 1000 >= total_terms
"""
