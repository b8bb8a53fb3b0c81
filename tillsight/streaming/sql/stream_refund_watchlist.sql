-- The customers refunded more than 40 dollars.
SELECT
    user_id,
    count(*) AS refunds,
    sum(refund_amount_usd) AS refunded,
    max(order_item_refund_id) AS last_refund_id
FROM order_item_refunds
JOIN shop_orders USING (order_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING refunded > 40
