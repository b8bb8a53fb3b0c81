-- Each product's runs of sale dates with the same most frequent price and cost.
WITH daily AS (
    SELECT
        product_id, created_at::DATE AS day, price_usd, cogs_usd,
        sum(count(*)) OVER (PARTITION BY product_id, day) AS items
    FROM order_items
    WHERE product_id IS NOT NULL AND price_usd IS NOT NULL AND cogs_usd IS NOT NULL
    GROUP BY product_id, day, price_usd, cogs_usd
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY count(*) DESC, price_usd DESC, cogs_usd DESC) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_id ORDER BY day)
            - row_number() OVER (PARTITION BY product_id, price_usd, cogs_usd ORDER BY day) AS run
    FROM daily
)
SELECT
    product_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) AS valid_to,
    price_usd, cogs_usd, sum(items) AS items_sold
FROM runs
GROUP BY product_id, price_usd, cogs_usd, run
