-- Each order with the ids and products of its primary items.
WITH baskets AS (
    SELECT order_id, list(struct_pack(order_item_id, product_id, is_primary_item) ORDER BY order_item_id) AS flags
    FROM order_items
    WHERE is_primary_item = 1
    GROUP BY ALL
)
SELECT order_id AS _id, user_id, coalesce(flags, []) AS primary_product
FROM shop_orders
LEFT JOIN baskets USING (order_id)
