-- Each product's monthly change in margin by volume, price and cost, worked in whole cents.
WITH monthly AS (
    SELECT
        product_id, date_trunc('month', created_at) AS first_day, count(*) AS items,
        (sum(price_usd) * 100)::HUGEINT AS earned, (sum(cogs_usd) * 100)::HUGEINT AS paid
    FROM order_items
    WHERE price_usd IS NOT NULL AND cogs_usd IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT
        coalesce(this.product_id, past.product_id) AS product,
        coalesce(this.first_day, past.first_day + INTERVAL 1 MONTH) AS opening,
        coalesce(this.items, 0) AS n, coalesce(this.earned, 0) AS r, coalesce(this.paid, 0) AS c,
        coalesce(past.items, 0) AS past_n, coalesce(past.earned - past.paid, 0) AS past_margin,
        this.earned * past.items - this.items * past.earned AS by_price,
        this.items * past.paid - this.paid * past.items AS by_cost,
        coalesce(sign(by_price) * ((2 * abs(by_price) + past.items) // (2 * past.items)), 0) AS price_cents,
        coalesce(sign(by_cost) * ((2 * abs(by_cost) + past.items) // (2 * past.items)), 0) AS cost_cents
    FROM monthly AS this
    FULL JOIN monthly AS past
        ON this.product_id IS NOT DISTINCT FROM past.product_id AND this.first_day = past.first_day + INTERVAL 1 MONTH
)
SELECT
    product AS product_id, year(opening)::INT AS year, month(opening)::INT AS month,
    n AS items_sold, r * 0.01 AS revenue, c * 0.01 AS cost, (r - c) * 0.01 AS margin,
    past_n AS prior_items_sold, past_margin * 0.01 AS prior_margin,
    (r - c - past_margin - price_cents - cost_cents) * 0.01 AS volume_effect,
    price_cents * 0.01 AS price_effect, cost_cents * 0.01 AS cost_effect
FROM paired
WHERE opening <= (SELECT max(first_day) FROM monthly)
