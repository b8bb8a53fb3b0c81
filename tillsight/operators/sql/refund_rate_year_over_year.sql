-- Each product's monthly share of items refunded, beside the same month of the year before.
WITH months AS (
    SELECT
        product_id,
        year(created_at)::INT AS year,
        month(created_at)::INT AS month,
        count(DISTINCT item.order_item_id) AS items_sold,
        count(DISTINCT refund.order_item_id) AS items_refunded,
        coalesce(sum(refund_amount_usd), 0) AS refunded_usd,
        items_refunded / items_sold AS refund_rate
    FROM order_items AS item
    LEFT JOIN order_item_refunds AS refund USING (order_item_id)
    GROUP BY product_id, year, month
)
SELECT this.*, earlier.refund_rate AS prior_year_rate
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.product_id IS NOT DISTINCT FROM this.product_id
    AND earlier.year = this.year - 1
    AND earlier.month = this.month
