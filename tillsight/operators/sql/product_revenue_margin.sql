-- Monthly revenue and margin of the main products and of all items.
WITH sales AS (SELECT *, price_usd - cogs_usd AS margin FROM order_items)
SELECT
    year(created_at)::INT AS year,
    month(created_at)::INT AS month,
    sum(price_usd) FILTER (product_id = 1) AS mrfuzzy_rev,
    sum(margin) FILTER (product_id = 1) AS mrfuzzy_marg,
    sum(price_usd) FILTER (product_id = 2) AS lovebear_rev,
    sum(margin) FILTER (product_id = 2) AS lovebear_marg,
    sum(price_usd) FILTER (product_id = 3) AS birthdaybear_rev,
    sum(margin) FILTER (product_id = 3) AS birthdaybear_marg,
    sum(price_usd) FILTER (product_id = 4) AS minibear_rev,
    sum(margin) FILTER (product_id = 4) AS minibear_marg,
    sum(price_usd) AS total_revenue,
    sum(margin) AS total_margin
FROM sales
GROUP BY ALL
ORDER BY year, month
