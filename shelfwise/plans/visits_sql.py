"""DuckDB SQL equivalents of the queries in :mod:`shelfwise.plans.visits`."""

_EVENTS = """log_events AS (
    SELECT *, epoch_us(logged_at) / 1e6 AS seconds, row_number() OVER (ORDER BY logged_at, event_id) AS step
    FROM (SELECT DISTINCT * FROM site_log WHERE logged_at IS NOT NULL)
)"""

VISIT_FUNNEL = f"""
WITH {_EVENTS}, paused AS (
    SELECT *, coalesce(seconds - lag(seconds) OVER (PARTITION BY visitor_id ORDER BY step) >= 1800, true) AS starts
    FROM log_events WHERE visitor_id IS NOT NULL
), cut AS (
    SELECT *, max(CASE WHEN starts THEN step END) OVER (PARTITION BY visitor_id ORDER BY step) AS visit FROM paused
), views AS (
    SELECT v.* FROM cut v SEMI JOIN cut s ON s.visit = v.visit AND s.event_type = 'search' AND s.step < v.step
    WHERE v.event_type = 'view' AND v.asin IS NOT NULL
), written AS (
    SELECT r.* FROM cut r SEMI JOIN views v ON v.visit = r.visit AND v.asin = r.asin AND v.step < r.step
    WHERE r.event_type = 'review'
), visits AS (
    SELECT visit, visitor_id, min(seconds) AS began, max(seconds) - min(seconds) AS lasted, count(*) AS events,
           bool_or(event_type = 'search') AS searched
    FROM cut GROUP BY visit, visitor_id
)
SELECT DATE '1970-01-01' + floor(began / 86400)::INTEGER AS visit_date, count(*) AS visits,
       count(DISTINCT visitor_id) AS visitors, sum(events)::BIGINT AS events, avg(lasted) AS mean_seconds,
       count(*) FILTER (searched) AS searched,
       count(*) FILTER (visit IN (SELECT visit FROM views)) AS viewed,
       count(*) FILTER (visit IN (SELECT visit FROM written)) AS reviewed
FROM visits GROUP BY visit_date
"""

TRACE_REVIEW_REFERRALS = f"""
WITH {_EVENTS}, owned AS (
    SELECT *, floor(seconds / 86400) AS day,
           CASE WHEN visitor_id IS NULL THEN reviewer_id ELSE first_value(reviewer_id IGNORE NULLS) OVER (
               PARTITION BY visitor_id ORDER BY step ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           ) END AS owner
    FROM log_events
)
SELECT review_id, count(*) AS views, count(*) FILTER (e.reviewer_id IS NULL) AS signed_out_views,
       first(referrer ORDER BY step) AS first_referrer, last(referrer ORDER BY step) AS last_referrer,
       max(floor(unix_review_time / 86400) - day)::INTEGER AS days_before
FROM reviews r JOIN owned e ON e.owner = r.reviewer_id AND e.asin = r.asin
WHERE event_type = 'view' AND floor(unix_review_time / 86400) - day BETWEEN 0 AND 30
GROUP BY review_id
"""
