-- The shop's sessions, orders and revenue in the 30 days before and from each product's first sale.
WITH periods AS (
    SELECT
        product_id,
        min(created_at)::DATE AS launch_date,
        unnest(['before', 'after']) AS period,
        unnest([-30, 0]) AS first_day
    FROM order_items
    JOIN products USING (product_id)
    GROUP BY product_id
)
SELECT
    product_id,
    period,
    launch_date,
    count(DISTINCT visit.website_session_id) AS sessions,
    count(order_id) AS orders,
    coalesce(sum(price_usd), 0) AS revenue,
    round((orders / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS conv_rate,
    round((revenue / nullif(sessions, 0))::DECIMAL(28, 12), 6) AS revenue_per_session
FROM periods
LEFT JOIN website_sessions AS visit
    ON visit.created_at::DATE BETWEEN launch_date + first_day AND launch_date + first_day + 29
LEFT JOIN shop_orders USING (website_session_id)
GROUP BY product_id, period, launch_date
