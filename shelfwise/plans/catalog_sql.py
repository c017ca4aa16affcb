"""DuckDB SQL reference implementations of the non-iterative queries in :mod:`shelfwise.plans.catalog`."""

from shelfwise.plans.shared_sql import CATEGORY_PATHS, PRICES, RATING

_REVIEW_STATS = f"""reviewed AS (
    SELECT asin, count(*) AS reviews, count({RATING}) AS ratings, sum({RATING}) AS stars FROM reviews GROUP BY asin
)"""

CATALOG_COVERAGE = f"""
WITH {PRICES}, {_REVIEW_STATS}, listed AS (
    SELECT asin, count(*) AS listings, count(DISTINCT price) AS distinct_prices FROM products GROUP BY asin
)
SELECT asin, coalesce(listings, 0) AS listings, coalesce(distinct_prices, 0) AS distinct_prices,
       coalesce(reviews, 0) AS reviews,
       CASE WHEN listed.listings IS NULL THEN 'unlisted' WHEN reviewed.reviews IS NULL THEN 'unreviewed'
            WHEN x IS NULL THEN 'unpriced' WHEN distinct_prices > 1 THEN 'conflicting'
            ELSE 'usable' END AS status
FROM listed FULL JOIN reviewed USING (asin) LEFT JOIN prices USING (asin)
WHERE asin IS NOT NULL
"""

CATEGORY_ROLLUP = f"""
WITH {PRICES}, {CATEGORY_PATHS}, {_REVIEW_STATS}, nodes AS (
    SELECT DISTINCT asin, array_to_string(path[:depth], ' > ') AS category, depth
    FROM (SELECT *, generate_subscripts(path, 1)::INTEGER AS depth FROM paths)
)
SELECT category, depth, count(*) AS books, coalesce(sum(reviews), 0)::BIGINT AS reviews, avg(x) AS mean_price,
       sum(stars) / nullif(sum(ratings), 0) AS mean_rating
FROM nodes LEFT JOIN prices USING (asin) LEFT JOIN reviewed USING (asin) GROUP BY category, depth
"""

SALES_RANK_LEADERS = f"""
WITH {_REVIEW_STATS}, ranks AS (
    SELECT entry.key AS section, asin, min(entry.value) AS best_rank
    FROM (SELECT asin, unnest(map_entries(sales_rank)) AS entry FROM products)
    WHERE asin IS NOT NULL AND entry.value IS NOT NULL GROUP BY 1, 2
)
SELECT section, (row_number() OVER (PARTITION BY section ORDER BY best_rank, asin))::INTEGER AS place,
       asin, best_rank, coalesce(reviews, 0) AS reviews, stars / nullif(ratings, 0) AS mean_rating
FROM ranks LEFT JOIN reviewed USING (asin) QUALIFY place <= 10
"""

RELATED_LINKS = """
WITH lists AS (
    SELECT asin, unnest(['also_bought', 'also_viewed', 'bought_together', 'buy_after_viewing']) AS relation,
           unnest([related.also_bought, related.also_viewed, related.bought_together,
                   related.buy_after_viewing]) AS entries
    FROM products
), links AS (
    SELECT asin, relation, other_asin, min(position)::INTEGER AS first_position
    FROM (SELECT *, unnest(entries) AS other_asin, generate_subscripts(entries, 1) AS position FROM lists)
    WHERE asin <> other_asin GROUP BY asin, relation, other_asin
)
SELECT *, EXISTS (SELECT 1 FROM products WHERE products.asin = links.other_asin) AS listed,
       EXISTS (SELECT 1 FROM links back WHERE back.relation = links.relation
               AND back.asin = links.other_asin AND back.other_asin = links.asin) AS mutual
FROM links
"""
