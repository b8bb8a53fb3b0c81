-- Revenue, cost and refunds by quarter, product and the channel of the order's session.
WITH channels AS (
    SELECT
        website_session_id,
        CASE
            WHEN utm_campaign = 'nonbrand' AND utm_source IN ('gsearch', 'bsearch') THEN utm_source || '_nonbrand'
            WHEN utm_campaign = 'brand' THEN 'brand_search'
            WHEN utm_source IS NOT NULL THEN 'other'
            WHEN http_referer IS NULL THEN 'direct_type_in'
            ELSE 'organic_search'
        END AS channel
    FROM website_sessions
),
paid_back AS (SELECT order_item_id, sum(refund_amount_usd) AS amount FROM order_item_refunds GROUP BY ALL)
SELECT
    year(item.created_at)::INT AS year,
    quarter(item.created_at)::INT AS quarter,
    coalesce(channel, 'unattributed') AS channel,
    product_id,
    product_name,
    count(*) AS items_sold,
    coalesce(sum(item.price_usd), 0) AS revenue,
    coalesce(sum(item.cogs_usd), 0) AS cost,
    coalesce(sum(amount), 0) AS refunded,
    revenue - cost - refunded AS net_margin
FROM order_items AS item
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN channels USING (website_session_id)
LEFT JOIN products USING (product_id)
LEFT JOIN paid_back USING (order_item_id)
GROUP BY 1, 2, 3, 4, 5
