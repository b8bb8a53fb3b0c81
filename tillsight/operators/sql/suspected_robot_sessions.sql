-- Sessions with 100 views or more, or with 20 or more within 60 seconds.
WITH paced AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY website_session_id ORDER BY epoch_us(created_at)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS views_in_minute
    FROM (SELECT DISTINCT * FROM website_pageviews)
)
SELECT
    website_session_id,
    count(*) AS pageviews,
    count(DISTINCT pageview_url) AS distinct_pages,
    min(created_at) AS first_at,
    max(created_at) AS last_at,
    max(views_in_minute) AS peak_views_per_minute
FROM paced
GROUP BY website_session_id
HAVING pageviews >= 100 OR peak_views_per_minute >= 20
