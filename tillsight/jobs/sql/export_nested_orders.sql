-- Each order with its lines, and each line with its product name and refunds.
WITH paid_back AS (
    SELECT
        order_item_id,
        list(struct_pack(order_item_refund_id, refund_amount_usd) ORDER BY order_item_refund_id) AS payments
    FROM order_item_refunds
    GROUP BY ALL
),
baskets AS (
    SELECT
        order_id,
        list(
            struct_pack(
                order_item_id, product_id, is_primary_item, price_usd, product_name, refunds := coalesce(payments, [])
            )
            ORDER BY order_item_id
        ) AS lines
    FROM order_items
    LEFT JOIN products USING (product_id)
    LEFT JOIN paid_back USING (order_item_id)
    GROUP BY ALL
)
SELECT order_id, created_at, user_id, price_usd, coalesce(lines, []) AS order_lines
FROM shop_orders
LEFT JOIN baskets USING (order_id)
