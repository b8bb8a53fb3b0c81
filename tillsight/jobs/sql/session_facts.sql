-- Each session's channel, depth, first and last page, duration, orders and revenue.
WITH browsing AS (
    SELECT
        website_session_id,
        count(DISTINCT website_pageview_id) AS depth,
        first(pageview_url ORDER BY website_pageview_id) AS landing_page,
        last(pageview_url ORDER BY website_pageview_id) AS exit_page,
        date_sub('second', min(created_at), max(created_at)) AS duration_seconds
    FROM website_pageviews
    GROUP BY ALL
),
buying AS (SELECT website_session_id, count(*) AS purchases, sum(price_usd) AS spent FROM shop_orders GROUP BY ALL)
SELECT
    website_session_id,
    created_at,
    CASE
        WHEN utm_campaign = 'nonbrand' AND utm_source IN ('gsearch', 'bsearch') THEN utm_source || '_nonbrand'
        WHEN utm_campaign = 'brand' THEN 'brand_search'
        WHEN utm_source IS NOT NULL THEN 'other'
        WHEN http_referer IS NULL THEN 'direct_type_in'
        ELSE 'organic_search'
    END AS channel,
    device_type,
    coalesce(depth, 0) AS pageviews,
    landing_page,
    exit_page,
    duration_seconds,
    coalesce(purchases, 0) AS orders,
    coalesce(spent, 0) AS revenue
FROM website_sessions
LEFT JOIN browsing USING (website_session_id)
LEFT JOIN buying USING (website_session_id)
