-- Sessions, orders and revenue ratios by the session's month.
SELECT
    year(visit.created_at)::INT AS year,
    month(visit.created_at)::INT AS month,
    count(DISTINCT website_session_id) AS sessions,
    count(order_id) AS orders,
    round((orders / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS session_to_order_conv_rate,
    round((sum(price_usd) / nullif(orders, 0))::DECIMAL(28, 12), 6) AS revenue_per_order,
    round((sum(price_usd) / nullif(sessions, 0))::DECIMAL(28, 12), 6) AS revenue_per_session
FROM website_sessions AS visit
LEFT JOIN shop_orders USING (website_session_id)
GROUP BY year, month
ORDER BY year, month
