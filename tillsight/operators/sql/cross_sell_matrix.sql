-- Per primary product, the pairs of order and add-on in all and with each main product added.
WITH add_ons AS (SELECT order_id, product_id FROM order_items WHERE is_primary_item = 0)
SELECT
    primary_product_id,
    count(*) AS total_orders,
    count(*) FILTER (product_id = 1) AS _xsold_p1,
    count(*) FILTER (product_id = 2) AS _xsold_p2,
    count(*) FILTER (product_id = 3) AS _xsold_p3,
    count(*) FILTER (product_id = 4) AS _xsold_p4,
    round((_xsold_p1 / nullif(total_orders, 0))::DECIMAL(28, 12), 4) AS p1_xsell_rt,
    round((_xsold_p2 / nullif(total_orders, 0))::DECIMAL(28, 12), 4) AS p2_xsell_rt,
    round((_xsold_p3 / nullif(total_orders, 0))::DECIMAL(28, 12), 4) AS p3_xsell_rt,
    round((_xsold_p4 / nullif(total_orders, 0))::DECIMAL(28, 12), 4) AS p4_xsell_rt
FROM shop_orders
LEFT JOIN add_ons USING (order_id)
WHERE created_at > TIMESTAMP '2014-12-05'
GROUP BY primary_product_id
