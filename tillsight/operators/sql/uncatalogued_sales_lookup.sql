-- The sales of products that the catalogue lacks, with their orders in chunks of a thousand.
WITH sold AS (
    SELECT product_id, count(*) AS items_sold, coalesce(sum(price_usd), 0) AS revenue
    FROM order_items ANTI JOIN products USING (product_id)
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        ((row_number() OVER (PARTITION BY primary_product_id ORDER BY order_id) - 1) // 1000)::INT AS chunk,
        count(*) OVER (PARTITION BY primary_product_id) AS order_count
    FROM shop_orders
),
chunks AS (
    SELECT
        primary_product_id, chunk, order_count,
        list(struct_pack(order_id, created_at, user_id, price_usd) ORDER BY order_id) AS related_orders
    FROM placed
    GROUP BY ALL
)
SELECT
    product_id, coalesce(chunk, 0) AS chunk, items_sold, revenue,
    coalesce(order_count, 0) AS order_count, coalesce(related_orders, []) AS related_orders
FROM sold
LEFT JOIN chunks ON product_id IS NOT DISTINCT FROM primary_product_id
