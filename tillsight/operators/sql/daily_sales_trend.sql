-- Each product's sales on every date since its first, with trailing and running revenue.
WITH sales AS (
    SELECT product_id, created_at::DATE AS sale_date, count(*) AS items_sold, sum(price_usd) AS revenue
    FROM order_items
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        product_id,
        unnest(generate_series(min(sale_date), (SELECT max(sale_date) FROM sales), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales
    GROUP BY product_id
),
days AS (
    SELECT product_id, sale_date, coalesce(items_sold, 0) AS items_sold, coalesce(revenue, 0) AS revenue
    FROM calendar
    LEFT JOIN sales USING (product_id, sale_date)
)
SELECT
    *,
    sum(revenue) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (by_date RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d,
    sum(revenue) OVER by_date AS cumulative_revenue
FROM days
WINDOW by_date AS (PARTITION BY product_id ORDER BY sale_date)
