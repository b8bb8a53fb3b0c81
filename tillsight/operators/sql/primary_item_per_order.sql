-- Each order with its first primary item, and whether the two name the same product.
WITH primaries AS (
    SELECT order_id, order_item_id, product_id, count(*) OVER (PARTITION BY order_id) AS primary_items
    FROM order_items
    WHERE is_primary_item = 1
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1
)
SELECT
    order_id, user_id, primary_product_id, coalesce(primary_items, 0) AS primary_items,
    order_item_id, product_id, product_name,
    CASE
        WHEN order_item_id IS NULL THEN 'none'
        WHEN primary_items > 1 THEN 'several'
        WHEN product_id IS NOT DISTINCT FROM primary_product_id THEN 'agrees'
        ELSE 'differs'
    END AS status
FROM shop_orders
LEFT JOIN primaries USING (order_id)
LEFT JOIN products USING (product_id)
