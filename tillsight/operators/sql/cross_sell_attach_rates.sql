-- The share of a primary product's orders with each add-on, and its lift over all orders.
WITH taken AS (
    SELECT
        order_id,
        primary_product_id,
        count(*) OVER (PARTITION BY primary_product_id) AS primary_orders,
        count(*) OVER () AS all_orders
    FROM shop_orders
    WHERE created_at > TIMESTAMP '2014-12-05' AND primary_product_id IS NOT NULL
),
pairs AS (
    SELECT primary_product_id, product_id, primary_orders, all_orders, count(DISTINCT order_id) AS pair_orders
    FROM taken
    JOIN order_items USING (order_id)
    WHERE is_primary_item = 0 AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    primary_product_id,
    product_id AS cross_sell_product_id,
    pair_orders,
    primary_orders,
    pair_orders / primary_orders AS attach_rate,
    attach_rate * all_orders / sum(pair_orders) OVER (PARTITION BY product_id) AS lift
FROM pairs
