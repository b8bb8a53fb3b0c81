-- Each order with the flags of its items.
WITH baskets AS (
    SELECT order_id, list({'is_primary_item': is_primary_item} ORDER BY order_item_id) AS flags
    FROM order_items
    GROUP BY ALL
)
SELECT order_id AS _id, user_id, coalesce(flags, []) AS primary_product
FROM shop_orders
LEFT JOIN baskets USING (order_id)
