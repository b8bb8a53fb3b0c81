-- Sessions, their orders and their revenue by month, computed in one go.
SELECT
    year(visit.created_at)::INT AS year,
    month(visit.created_at)::INT AS month,
    count(DISTINCT website_session_id) AS sessions,
    count(order_id) AS orders,
    sum(price_usd) AS revenue
FROM website_sessions AS visit
LEFT JOIN shop_orders USING (website_session_id)
GROUP BY ALL
