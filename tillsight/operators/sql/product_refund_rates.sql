-- The main products' item-refund pairs and the share that are refunds, by month of two seasons.
WITH seasons(first_at, last_at) AS (
    VALUES (TIMESTAMP '2013-06-01', TIMESTAMP '2013-12-30'), (TIMESTAMP '2014-06-01', TIMESTAMP '2014-12-30')
),
lines AS (
    SELECT first_at AS season, created_at, product_id, (order_item_refund_id IS NOT NULL)::INT AS refunded
    FROM order_items
    JOIN seasons ON created_at BETWEEN first_at AND last_at
    LEFT JOIN order_item_refunds USING (order_item_id)
)
SELECT
    year(created_at)::INT AS year,
    month(created_at)::INT AS month,
    count(*) FILTER (product_id = 1) AS P1_orders,
    round((avg(refunded) FILTER (product_id = 1))::DECIMAL(28, 12), 4) AS p1_refund_rate,
    count(*) FILTER (product_id = 2) AS P2_orders,
    round((avg(refunded) FILTER (product_id = 2))::DECIMAL(28, 12), 4) AS p2_refund_rate,
    count(*) FILTER (product_id = 3) AS P3_orders,
    round((avg(refunded) FILTER (product_id = 3))::DECIMAL(28, 12), 4) AS p3_refund_rate,
    count(*) FILTER (product_id = 4) AS P4_orders,
    round((avg(refunded) FILTER (product_id = 4))::DECIMAL(28, 12), 4) AS p4_refund_rate
FROM lines
GROUP BY year, month
ORDER BY year, month
