-- Every item of a known order and product, with each of its refunds.
SELECT item.order_id, product_id, product_name, refund_amount_usd
FROM order_items AS item
JOIN products USING (product_id)
LEFT JOIN order_item_refunds USING (order_item_id)
WHERE item.order_id IN (SELECT order_id FROM shop_orders)
