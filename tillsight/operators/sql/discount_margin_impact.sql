-- Margin before and after a tenth off above 48 dollars, by month and primary product.
WITH repriced AS (
    SELECT *, price_usd * if(price_usd > 48, 0.9, 1.0) AS final_price
    FROM shop_orders
    WHERE price_usd IS NOT NULL AND cogs_usd IS NOT NULL
)
SELECT
    year(created_at)::INT AS year,
    month(created_at)::INT AS month,
    primary_product_id,
    count(*) AS orders,
    count(*) FILTER (price_usd > 48) AS discounted_orders,
    sum(price_usd - cogs_usd) AS margin_before,
    sum(final_price - cogs_usd) AS margin_after,
    sum(price_usd - final_price) AS discount_cost,
    count(*) FILTER (price_usd >= cogs_usd AND final_price < cogs_usd) AS orders_turned_to_loss
FROM repriced
GROUP BY ALL
