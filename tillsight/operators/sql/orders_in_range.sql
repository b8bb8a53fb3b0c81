-- The orders of the shop's first six days.
SELECT *
FROM shop_orders
WHERE created_at >= TIMESTAMP '2012-03-19' AND created_at < TIMESTAMP '2012-03-25'
