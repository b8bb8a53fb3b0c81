-- Each customer's orders, refunds and net value, with the source of the first order.
WITH bought AS (
    SELECT
        user_id,
        count(*) AS orders,
        min(created_at) AS first_order_at,
        max(created_at) AS last_order_at,
        first(website_session_id ORDER BY created_at, order_id) AS website_session_id,
        coalesce(sum(price_usd), 0) AS revenue,
        coalesce(sum(cogs_usd), 0) AS cost
    FROM shop_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
paid_back AS (
    SELECT user_id, count(*) AS payments, sum(refund_amount_usd) AS amount
    FROM order_item_refunds
    JOIN shop_orders USING (order_id)
    GROUP BY user_id
)
SELECT
    user_id,
    orders,
    first_order_at,
    last_order_at,
    utm_source AS first_utm_source,
    utm_campaign AS first_utm_campaign,
    revenue,
    cost,
    coalesce(payments, 0) AS refunds,
    coalesce(amount, 0) AS refunded,
    revenue - cost - refunded AS net_value
FROM bought
LEFT JOIN paid_back USING (user_id)
LEFT JOIN website_sessions USING (website_session_id)
