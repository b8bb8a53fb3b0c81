-- Sessions, single-view sessions and orders per month and landing page.
WITH landings AS (
    SELECT
        website_session_id,
        first(pageview_url ORDER BY website_pageview_id) AS landing_page,
        count(DISTINCT website_pageview_id) AS depth
    FROM website_pageviews
    GROUP BY ALL
)
SELECT
    year(visit.created_at)::INT AS year,
    month(visit.created_at)::INT AS month,
    landing_page,
    count(DISTINCT website_session_id) AS sessions,
    count(DISTINCT website_session_id) FILTER (depth = 1) AS bounces,
    count(order_id) AS orders,
    round((bounces / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS bounce_rate,
    round((orders / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS conv_rate
FROM website_sessions AS visit
JOIN landings USING (website_session_id)
LEFT JOIN shop_orders USING (website_session_id)
GROUP BY year, month, landing_page
