-- Each product's period with the greatest excess of refunds, by trying every pair of its sale dates.
WITH daily AS (
    SELECT
        product_id, created_at::DATE AS day, count(*) AS sold,
        count(*) FILTER (order_item_id IN (SELECT order_item_id FROM order_item_refunds)) AS refunded
    FROM order_items
    GROUP BY product_id, day
),
running AS (
    SELECT
        *,
        sum(sold) OVER (PARTITION BY product_id ORDER BY day) AS sold_so_far,
        sum(refunded) OVER (PARTITION BY product_id ORDER BY day) AS refunded_so_far,
        sum(sold) OVER (PARTITION BY product_id) AS all_sold,
        sum(refunded) OVER (PARTITION BY product_id) AS all_refunded
    FROM daily
),
periods AS (
    SELECT
        product_id, a.day AS first_date, b.day AS last_date, a.all_sold, a.all_refunded,
        b.sold_so_far - a.sold_so_far + a.sold AS items_sold,
        b.refunded_so_far - a.refunded_so_far + a.refunded AS items_refunded,
        items_refunded * a.all_sold - items_sold * a.all_refunded AS excess
    FROM running AS a JOIN running AS b USING (product_id)
    WHERE a.day <= b.day
)
SELECT
    product_id, first_date, last_date, items_sold, items_refunded,
    excess / all_sold AS excess_refunds,
    items_refunded / items_sold AS refund_rate,
    (all_refunded - items_refunded) / (all_sold - items_sold) AS other_refund_rate
FROM periods
WHERE excess > 0
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY excess DESC, last_date, first_date DESC) = 1
