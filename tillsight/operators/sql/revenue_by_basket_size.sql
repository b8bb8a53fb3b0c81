-- The revenue of the first product's orders per basket size.
SELECT items_purchased AS _id, coalesce(sum(price_usd), 0) AS total
FROM shop_orders
WHERE primary_product_id = 1
GROUP BY ALL
