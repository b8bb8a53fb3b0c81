-- Price and cost of the orders whose primary product is the fourth.
SELECT order_id AS _id, price_usd, cogs_usd
FROM shop_orders
WHERE primary_product_id = 4
