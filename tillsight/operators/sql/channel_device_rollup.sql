-- Sessions, orders and revenue by quarter, channel and device, with subtotals.
WITH labelled AS (
    SELECT
        website_session_id,
        year(created_at) || '-Q' || quarter(created_at) AS period,
        CASE
            WHEN utm_campaign = 'nonbrand' AND utm_source IN ('gsearch', 'bsearch') THEN utm_source || '_nonbrand'
            WHEN utm_campaign = 'brand' THEN 'brand_search'
            WHEN utm_source IS NOT NULL THEN 'other'
            WHEN http_referer IS NULL THEN 'direct_type_in'
            ELSE 'organic_search'
        END AS channel,
        device_type
    FROM website_sessions
)
SELECT
    (3 - grouping(period) - grouping(channel) - grouping(device_type))::INT AS level,
    period,
    channel,
    device_type,
    count(DISTINCT website_session_id) AS sessions,
    count(order_id) AS orders,
    coalesce(sum(price_usd), 0) AS revenue,
    round((orders / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS conv_rate
FROM labelled
LEFT JOIN shop_orders USING (website_session_id)
GROUP BY ROLLUP (period, channel, device_type)
HAVING sessions > 0
