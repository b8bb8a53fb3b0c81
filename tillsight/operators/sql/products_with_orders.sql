-- Each product's orders, in order of id, in chunks of a thousand.
WITH placed AS (
    SELECT
        primary_product_id AS product_id,
        ((row_number() OVER (PARTITION BY primary_product_id ORDER BY order_id) - 1) // 1000)::INT AS chunk,
        count(*) OVER (PARTITION BY primary_product_id) AS order_count,
        purchase
    FROM shop_orders AS purchase
),
chunks AS (
    SELECT product_id, chunk, order_count, list(purchase ORDER BY purchase.order_id) AS related_orders
    FROM placed
    GROUP BY ALL
)
SELECT
    product_id,
    coalesce(chunk, 0) AS chunk,
    product_name,
    coalesce(order_count, 0) AS order_count,
    coalesce(related_orders, []) AS related_orders
FROM products
LEFT JOIN chunks USING (product_id)
