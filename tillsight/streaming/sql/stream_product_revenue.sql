-- Items, revenue and margin per date and product.
SELECT
    created_at::DATE AS sale_date,
    product_id,
    product_name,
    count(*) AS items_sold,
    sum(price_usd) AS revenue,
    sum(price_usd - cogs_usd) AS margin
FROM order_items
LEFT JOIN products USING (product_id)
GROUP BY ALL
