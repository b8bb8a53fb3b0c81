-- The orders whose primary product is the first or the second.
SELECT *
FROM shop_orders
WHERE primary_product_id IN (1, 2)
