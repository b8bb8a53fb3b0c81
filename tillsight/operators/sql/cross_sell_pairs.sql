-- Each order since the fourth product's launch with each of its add-ons.
WITH add_ons AS (SELECT order_id, product_id FROM order_items WHERE is_primary_item = 0)
SELECT order_id, primary_product_id, created_at AS ordered_at, product_id AS cross_sell_product_id
FROM shop_orders
LEFT JOIN add_ons USING (order_id)
WHERE created_at > TIMESTAMP '2014-12-05'
