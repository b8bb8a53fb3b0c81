-- The hundred most common sequences of distinct pages, and their sessions with an order.
WITH first_views AS (
    SELECT website_session_id, pageview_url, min(website_pageview_id) AS first_id
    FROM website_pageviews
    WHERE pageview_url IS NOT NULL
    GROUP BY ALL
),
paths AS (
    SELECT website_session_id, string_agg(pageview_url, ' > ' ORDER BY first_id) AS path
    FROM first_views
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS path_rank,
    path,
    count(*) AS sessions,
    count(*) FILTER (website_session_id IN (SELECT website_session_id FROM shop_orders)) AS ordering_sessions
FROM paths
GROUP BY path
QUALIFY path_rank <= 100
