-- Every order's price, and that price with a tenth off above 48 dollars.
SELECT price_usd AS originalPrice, price_usd * if(price_usd > 48, 0.9, 1.0) AS finalprice
FROM shop_orders
