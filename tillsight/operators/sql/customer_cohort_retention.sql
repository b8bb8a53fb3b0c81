-- Each month's new customers, followed through every later month.
WITH purchases AS (
    SELECT
        user_id,
        price_usd,
        created_at,
        date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month,
        date_diff('month', cohort_month, created_at) AS months_since
    FROM shop_orders
    WHERE user_id IS NOT NULL
),
grid AS (
    SELECT
        cohort_month,
        count(DISTINCT user_id) AS cohort_users,
        unnest(range(date_diff('month', cohort_month, (SELECT max(created_at) FROM purchases)) + 1)) AS months_since
    FROM purchases
    GROUP BY cohort_month
),
cells AS (
    SELECT
        cohort_month,
        months_since::INT AS months_since,
        cohort_users,
        count(DISTINCT user_id) AS active_users,
        coalesce(sum(price_usd), 0) AS revenue
    FROM grid
    LEFT JOIN purchases USING (cohort_month, months_since)
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue,
    active_users / cohort_users AS retention
FROM cells
