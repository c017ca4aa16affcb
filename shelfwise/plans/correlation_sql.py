"""DuckDB SQL equivalents of the queries in :mod:`shelfwise.plans.correlation`."""

from shelfwise.plans.shared_sql import (
    CATEGORIES,
    FILLED_LENGTH,
    LENGTH,
    LISTING_OBSERVATIONS,
    PRICED_BOOKS,
    PRICES,
    RATING,
    TERMS,
    COMPLETE_REVIEW_OBSERVATIONS,
    YEAR,
    R,
)

_MOMENT_SUMS = """count(*) AS n, coalesce(sum(x), 0) AS sum_x, coalesce(sum(y), 0) AS sum_y,
    coalesce(sum(x * y), 0) AS sum_xy, coalesce(sum(x * x), 0) AS sum_xx, coalesce(sum(y * y), 0) AS sum_yy"""

CORR_PRICE_LENGTH = (
    f"WITH {LISTING_OBSERVATIONS} SELECT count(*) AS n, {R} AS r FROM listing_points"
)

CORR_COMPLETE_REVIEWS = f"WITH {COMPLETE_REVIEW_OBSERVATIONS} SELECT count(*) AS n, {R} AS r FROM written_points"

PEARSON_FROM_MOMENTS = CORR_COMPLETE_REVIEWS

PEARSON_MOMENTS = (
    f"WITH {COMPLETE_REVIEW_OBSERVATIONS} SELECT {_MOMENT_SUMS} FROM written_points"
)

PEARSON_MOMENTS_BY_COHORT = f"""
WITH {COMPLETE_REVIEW_OBSERVATIONS}
SELECT coalesce({YEAR}::VARCHAR, 'undated') AS cohort, {_MOMENT_SUMS}, {R} AS r FROM written_points GROUP BY 1
UNION ALL
SELECT 'all', {_MOMENT_SUMS}, {R} FROM written_points
"""

CORR_ONE_REVIEW_PER_REVIEWER = f"""
WITH {PRICES}, used AS (
    SELECT 'all' AS variant, * FROM reviews
    UNION ALL
    SELECT 'latest', * FROM reviews
    QUALIFY reviewer_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY asin, reviewer_id ORDER BY unix_review_time DESC NULLS LAST, review_id DESC)
), points AS (
    SELECT variant, x, avg({FILLED_LENGTH}) AS y, count(*) AS reviews
    FROM used JOIN prices USING (asin) GROUP BY variant, asin, x
)
SELECT variant, count(x) AS n, coalesce(sum(reviews), 0)::BIGINT AS reviews, {R} AS r
FROM (VALUES ('all'), ('latest')) AS variants(variant) LEFT JOIN points USING (variant)
GROUP BY variant
"""

CORR_BY_LENGTH_RULE = rf"""
WITH {PRICES}, rules AS (
    SELECT unnest(['spaces', 'words', 'terms', 'characters']) AS length_rule
), lengths AS (
    SELECT asin, unnest(['spaces', 'words', 'terms', 'characters']) AS length_rule,
           unnest([{LENGTH}, len(regexp_extract_all(review_text, '[^ \t\n\v\f\r]+')),
                   coalesce(len({TERMS}), 0), length(review_text)]) AS size
    FROM reviews WHERE review_text IS NOT NULL
), points AS (
    SELECT length_rule, x, avg(size) AS y FROM lengths JOIN prices USING (asin) GROUP BY length_rule, asin, x
)
SELECT length_rule, count(x) AS n, avg(y) AS mean_length, {R} AS r
FROM rules LEFT JOIN points USING (length_rule) GROUP BY length_rule
"""

CORR_BY_CATEGORY = f"""
WITH {PRICED_BOOKS}, {CATEGORIES}
SELECT category, count(*) AS n, avg(x) AS mean_price, avg(y) AS mean_length, {R} AS r
FROM priced_books JOIN book_categories USING (asin) GROUP BY category
"""

CORR_AT_YEAR_END = f"""
WITH {PRICES}, years AS (
    SELECT DISTINCT {YEAR} AS review_year FROM reviews WHERE unix_review_time IS NOT NULL
), points AS (
    SELECT review_year, x, avg({FILLED_LENGTH}) AS y
    FROM reviews JOIN prices USING (asin) JOIN years ON {YEAR} <= review_year
    GROUP BY review_year, asin, x
)
SELECT review_year, count(x) AS n, {R} AS r FROM years LEFT JOIN points USING (review_year) GROUP BY 1
"""

SPEARMAN_PRICE_LENGTH = f"""
WITH {PRICED_BOOKS}
SELECT count(*) AS n, {R} AS r
FROM (
    SELECT (rank() OVER (ORDER BY x) + count(*) OVER (ORDER BY x)) / 2,
           (rank() OVER (ORDER BY y) + count(*) OVER (ORDER BY y)) / 2
    FROM priced_books
) AS ranks(x, y)
"""

BOOK_METRIC_CORRELATIONS = f"""
WITH names AS (
    SELECT unnest(['length', 'price', 'rank', 'rating', 'reviews']) AS metric
), listed AS (
    SELECT asin, min(price) FILTER (isfinite(price) AND price > 0) AS lowest_price,
           min(list_min(map_values(sales_rank))) AS best_rank
    FROM products GROUP BY asin
), reviewed AS (
    SELECT asin, avg({LENGTH}) AS mean_length, avg({RATING}) AS mean_rating, count(*) AS reviews
    FROM reviews GROUP BY asin
), metrics AS (
    SELECT asin, unnest(['length', 'price', 'rank', 'rating', 'reviews']) AS metric,
           unnest([mean_length, lowest_price, best_rank, mean_rating, reviews]) AS value
    FROM listed JOIN reviewed USING (asin)
), points AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y
    FROM metrics a JOIN metrics b USING (asin) WHERE a.value IS NOT NULL AND b.value IS NOT NULL
)
SELECT metric_a, metric_b, count(x) AS n, {R} AS r
FROM (SELECT a.metric AS metric_a, b.metric AS metric_b FROM names a JOIN names b ON a.metric < b.metric)
LEFT JOIN points USING (metric_a, metric_b)
GROUP BY metric_a, metric_b
"""

LENGTH_BY_PRICE_DECILE = f"""
WITH {PRICED_BOOKS}
SELECT decile::INTEGER AS decile, count(*) AS books, min(x) AS min_price, max(x) AS max_price,
       avg(y) AS mean_length, median(y) AS median_length
FROM (SELECT *, 1 + 10 * (rank() OVER (ORDER BY x) - 1) // count(*) OVER () AS decile FROM priced_books)
GROUP BY 1
"""

CORR_INFLUENTIAL_BOOKS = f"""
WITH {PRICED_BOOKS}, tried AS (
    SELECT left_out AS asin, price, avg_length, (SELECT {R} FROM priced_books) AS r, {R} AS r_without
    FROM priced_books AS candidates(left_out, price, avg_length) JOIN priced_books ON asin <> left_out
    GROUP BY left_out, price, avg_length
)
SELECT (row_number() OVER (ORDER BY round(abs(r - r_without), 12) DESC, asin))::INTEGER AS place, *
FROM tried WHERE r_without IS NOT NULL QUALIFY place <= 20
"""
