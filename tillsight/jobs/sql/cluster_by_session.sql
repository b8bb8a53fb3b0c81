-- Each session id's rows among the sessions, the pageviews and the orders.
WITH ids AS (
    SELECT website_session_id, 'session' AS kind FROM website_sessions
    UNION ALL
    SELECT website_session_id, 'pageview' FROM website_pageviews
    UNION ALL
    SELECT website_session_id, 'order' FROM shop_orders
)
SELECT
    website_session_id,
    count(*) FILTER (kind = 'session') AS session_rows,
    count(*) FILTER (kind = 'pageview') AS pageview_rows,
    count(*) FILTER (kind = 'order') AS order_rows
FROM ids
WHERE website_session_id IS NOT NULL
GROUP BY ALL
