-- The orders since the fourth product's launch.
SELECT order_id, primary_product_id, created_at AS ordered_at
FROM shop_orders
WHERE ordered_at > TIMESTAMP '2014-12-05'
