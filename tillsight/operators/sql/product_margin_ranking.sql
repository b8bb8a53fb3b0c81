-- Products by lifetime revenue minus cost.
SELECT
    {'id': product_id} AS _id,
    coalesce(sum(price_usd), 0) AS price,
    coalesce(sum(cogs_usd), 0) AS cost,
    price - cost AS benefit
FROM order_items
GROUP BY product_id
ORDER BY benefit DESC
