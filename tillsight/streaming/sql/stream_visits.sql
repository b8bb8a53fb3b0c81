-- Each session's views, split wherever more than half an hour passes.
WITH paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at) AS pause
    FROM (SELECT DISTINCT * FROM website_pageviews)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY website_session_id ORDER BY created_at) AS nth
    FROM paused
)
SELECT website_session_id, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS pageviews
FROM numbered
GROUP BY website_session_id, nth
