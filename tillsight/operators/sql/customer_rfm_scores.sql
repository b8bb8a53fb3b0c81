-- Each customer's recency, frequency and spend, graded by rank among all customers.
WITH customers AS (
    SELECT
        user_id,
        ((SELECT max(created_at)::DATE FROM shop_orders) - max(created_at)::DATE)::INT AS recency_days,
        count(*) AS frequency,
        coalesce(sum(price_usd), 0) AS monetary
    FROM shop_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
