-- Per primary product, the share of orders old enough that the customer followed with another in time.
WITH followed AS (
    SELECT
        primary_product_id,
        (SELECT max(created_at)::DATE FROM shop_orders) - created_at::DATE AS age,
        lead(created_at::DATE) OVER (PARTITION BY user_id ORDER BY created_at, order_id) - created_at::DATE AS gap
    FROM shop_orders
    WHERE user_id IS NOT NULL
)
SELECT
    primary_product_id,
    count(*) AS orders,
    round((avg(if(gap <= 30, 1, 0)) FILTER (age >= 30))::DECIMAL(28, 12), 4) AS reorder_rate_30d,
    round((avg(if(gap <= 90, 1, 0)) FILTER (age >= 90))::DECIMAL(28, 12), 4) AS reorder_rate_90d,
    round((avg(if(gap <= 365, 1, 0)) FILTER (age >= 365))::DECIMAL(28, 12), 4) AS reorder_rate_365d
FROM followed
GROUP BY primary_product_id
