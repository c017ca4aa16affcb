"""DuckDB SQL equivalents of the queries in :mod:`shelfwise.plans.reviews`."""

from shelfwise.plans.shared_sql import DATE, LENGTH, RATING, TERMS, HELPFUL_VOTES

VALIDATE_REVIEWS = f"""
WITH {HELPFUL_VOTES}, faults AS (
    SELECT review_id, unnest([
        CASE WHEN coalesce(asin, '') = '' THEN 'no_asin' END,
        CASE WHEN coalesce(reviewer_id, '') = '' THEN 'no_reviewer' END,
        CASE WHEN coalesce(review_text, '') = '' THEN 'no_text' END,
        CASE WHEN asin <> '' AND asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
             THEN 'unknown_book' END,
        CASE WHEN {RATING} IS NULL THEN 'bad_rating' END,
        CASE WHEN b IS NULL THEN 'bad_votes' END,
        CASE WHEN NOT coalesce(review_time = strftime({DATE}, '%m %-d, %Y'), false) THEN 'bad_date' END
    ]) AS fault
    FROM voted
)
SELECT * FROM faults WHERE fault IS NOT NULL
"""

LATEST_REVIEW_PER_REVIEWER = """
SELECT review_id, asin, reviewer_id, overall, review_text, unix_review_time,
       count(*) OVER submission AS versions, count(DISTINCT review_text) OVER submission AS distinct_texts
FROM reviews
WINDOW submission AS (
    PARTITION BY asin, reviewer_id, CASE WHEN asin IS NULL OR reviewer_id IS NULL THEN review_id END)
QUALIFY row_number() OVER (submission ORDER BY unix_review_time DESC NULLS LAST, review_id DESC) = 1
"""

PASTED_REVIEWS = f"""
SELECT min(review_id) AS first_review_id, reviewer_id, count(*) AS reviews, count(DISTINCT asin) AS books,
       len(wording)::INTEGER AS terms
FROM (SELECT *, {TERMS} AS wording FROM reviews)
WHERE asin IS NOT NULL AND reviewer_id IS NOT NULL AND wording IS NOT NULL
GROUP BY reviewer_id, wording HAVING books >= 2
"""

BOOK_RATING_SUMMARY = f"""
SELECT asin, title, count(review_id) AS reviews, count(DISTINCT reviewer_id) AS reviewers,
       [count(*) FILTER (overall = 1), count(*) FILTER (overall = 2), count(*) FILTER (overall = 3),
        count(*) FILTER (overall = 4), count(*) FILTER (overall = 5)] AS star_counts,
       avg({RATING}) AS mean_rating, max({DATE}) AS last_review_date
FROM (SELECT asin, min(title) AS title FROM products WHERE asin IS NOT NULL GROUP BY asin)
LEFT JOIN reviews USING (asin)
GROUP BY asin, title
"""

MOST_HELPFUL_REVIEWS = f"""
WITH {HELPFUL_VOTES}
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY a DESC, b, review_id))::INTEGER AS place,
       review_id, a AS helpful_votes, b AS total_votes, summary
FROM voted WHERE asin IS NOT NULL AND a >= 1 QUALIFY place <= 3
"""

REVIEWER_PROFILES = f"""
WITH {HELPFUL_VOTES}, rated AS (
    SELECT *, {RATING} AS rating FROM voted
), others AS (
    SELECT own.review_id, avg(other.rating) AS others_mean
    FROM rated own JOIN rated other ON own.asin = other.asin AND own.reviewer_id IS DISTINCT FROM other.reviewer_id
    GROUP BY own.review_id
)
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT asin) AS books, avg({LENGTH}) AS avg_length,
       sum(a) / nullif(sum(b), 0) AS helpful_share, avg(rating) AS mean_rating,
       avg(abs(rating - others_mean)) AS disagreement
FROM rated LEFT JOIN others USING (review_id) WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
"""

MONTHLY_RATING_TREND = f"""
SELECT DISTINCT asin, month_start,
       count(*) OVER this_month AS reviews, avg(overall) OVER this_month AS mean_rating,
       avg(overall) OVER (to_date RANGE INTERVAL 2 MONTHS PRECEDING) AS rating_3_months,
       count(*) OVER to_date AS reviews_to_date, avg(overall) OVER to_date AS rating_to_date
FROM (SELECT *, date_trunc('month', {DATE})::DATE AS month_start FROM reviews)
WHERE asin IS NOT NULL AND month_start IS NOT NULL AND overall BETWEEN 1 AND 5
WINDOW this_month AS (PARTITION BY asin, month_start), to_date AS (PARTITION BY asin ORDER BY month_start)
"""

REVIEW_BURSTS = f"""
WITH dated AS (
    SELECT asin, reviewer_id, {DATE} AS written, count(*) OVER (PARTITION BY asin) AS total
    FROM reviews WHERE unix_review_time IS NOT NULL
), spans AS (
    SELECT asin, start_date, count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers,
           count(*) / total AS share
    FROM (SELECT DISTINCT asin, written AS start_date FROM dated) JOIN dated USING (asin)
    WHERE written BETWEEN start_date AND start_date + 6 GROUP BY asin, start_date, total
)
SELECT * FROM spans WHERE reviews >= 3
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY reviews DESC, start_date) = 1
"""

CO_REVIEWED_BOOKS = """
WITH readings AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS readers
    FROM (SELECT DISTINCT asin, reviewer_id FROM reviews WHERE reviewer_id IS NOT NULL)
), pairs AS (
    SELECT a.asin, b.asin AS other_asin, count(*) AS shared, shared / (a.readers + b.readers - shared) AS jaccard
    FROM readings a JOIN readings b ON a.reviewer_id = b.reviewer_id AND a.asin <> b.asin
    GROUP BY a.asin, b.asin, a.readers, b.readers
)
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY shared DESC, other_asin))::INTEGER AS place,
       other_asin, shared, jaccard
FROM pairs WHERE shared >= 2 QUALIFY place <= 5
"""
