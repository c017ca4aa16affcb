"""DuckDB expressions and common table expressions (CTEs) shared across the SQL queries."""

LENGTH = "len(string_split(review_text, ' '))"
FILLED_LENGTH = f"coalesce({LENGTH}, 1)"
RATING = "CASE WHEN overall BETWEEN 1 AND 5 THEN overall END"
DATE = "(DATE '1970-01-01' + floor(unix_review_time / 86400)::INTEGER)"
YEAR = f"year({DATE})::INTEGER"
TERMS = "string_split(nullif(lower(trim(regexp_replace(review_text, '[^A-Za-z0-9]+', ' ', 'g'))), ''), ' ')"

# Pearson correlation of columns x and y. Both must be non-null.
R = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

HELPFUL_VOTES = r"""voted AS (
    SELECT * EXCLUDE (a, b), CASE WHEN a <= b THEN a END AS a, CASE WHEN a <= b THEN b END AS b
    FROM (
        SELECT *,
               try_cast(regexp_extract(helpful, '^\[([0-9]{1,9}), [0-9]{1,9}\]$', 1) AS INTEGER) AS a,
               try_cast(regexp_extract(helpful, '^\[[0-9]{1,9}, ([0-9]{1,9})\]$', 1) AS INTEGER) AS b
        FROM reviews
    )
)"""

PRICES = """prices AS (
    SELECT asin, min(price) AS x FROM products WHERE isfinite(price) AND price > 0 GROUP BY asin
)"""

PRICED_BOOKS = f"""{PRICES}, priced_books AS (
    SELECT asin, x, avg({FILLED_LENGTH}::DOUBLE) AS y FROM prices JOIN reviews USING (asin) GROUP BY asin, x
)"""

LISTING_OBSERVATIONS = f"""listing_points AS (
    SELECT asin, try_cast(price AS FLOAT)::DOUBLE AS x, y
    FROM products
    JOIN (SELECT coalesce(asin, '') AS asin, avg({FILLED_LENGTH}) AS y FROM reviews GROUP BY 1) USING (asin)
    WHERE isfinite(try_cast(price AS FLOAT)) AND try_cast(price AS FLOAT) > 0
)"""

COMPLETE_REVIEW_OBSERVATIONS = f"""written_points AS (
    SELECT asin, price AS x, avg({LENGTH}) AS y, min(unix_review_time) AS unix_review_time
    FROM (SELECT DISTINCT asin, price FROM products WHERE isfinite(price)) JOIN reviews USING (asin)
    WHERE review_text IS NOT NULL
    GROUP BY asin, price
)"""

CATALOGUED = """catalogued AS (
    SELECT review_id, asin, review_text FROM reviews
    WHERE review_text IS NOT NULL AND asin IN (SELECT asin FROM products)
)"""

CATEGORY_PATHS = """paths AS (
    SELECT asin, path FROM (SELECT asin, unnest(categories) AS path FROM products)
    WHERE asin IS NOT NULL AND len(path) > 0 AND list_count(path) = len(path)
)"""

CATEGORIES = f"""{CATEGORY_PATHS}, book_categories AS (
    SELECT DISTINCT asin, array_to_string(path, ' > ') AS category FROM paths
)"""

# Requires a relation named corpus with asin and review_text columns.
CORPUS_SCORES = f"""counts AS (
    SELECT asin, term, count(*) AS occurrences
    FROM (SELECT asin, unnest({TERMS}) AS term FROM corpus WHERE asin IS NOT NULL)
    GROUP BY asin, term
), scores AS (
    SELECT *, occurrences / doc_length AS tf, ln(n_docs / docs_with_term) AS idf, tf * idf AS tfidf
    FROM (
        SELECT *,
               (sum(occurrences) OVER (PARTITION BY asin))::BIGINT AS doc_length,
               count(*) OVER (PARTITION BY term) AS docs_with_term,
               (SELECT count(DISTINCT asin) FROM counts) AS n_docs
        FROM counts
    )
)"""

SCORES = f"corpus AS (SELECT * FROM reviews), {CORPUS_SCORES}"

CURRENT_REVIEWS = """current_reviews AS (
    SELECT * FROM reviews WHERE review_id NOT IN (SELECT review_id FROM review_changes)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, op, changed_at) FROM review_changes
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op <> 'delete'
)"""
