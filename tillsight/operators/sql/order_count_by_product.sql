-- The orders per primary product from the shop's second day on.
SELECT primary_product_id AS _id, count(*) AS count
FROM shop_orders
WHERE created_at >= TIMESTAMP '2012-03-20'
GROUP BY ALL
