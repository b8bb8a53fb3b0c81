-- Users who spent over 90 dollars or were refunded over 40, adding up the refund ids as items.
WITH payments(type, threshold, user_id, items, amount) AS (
    SELECT 'purchase', 90, user_id, items_purchased, price_usd FROM shop_orders
    UNION ALL
    SELECT 'refund', 40, user_id, order_item_refund_id, refund_amount_usd
    FROM order_item_refunds
    JOIN shop_orders USING (order_id)
)
SELECT
    type,
    user_id,
    sum(items)::DECIMAL(38, 0) AS total_items,
    sum(amount) AS sum_of_prices,
    round(avg(amount)::DECIMAL(28, 12), 6) AS average_price_of_goods
FROM payments
GROUP BY type, threshold, user_id
HAVING sum_of_prices > threshold
