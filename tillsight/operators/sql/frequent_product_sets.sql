-- Every subset of every basket, kept if at least 5 baskets and 0.2% of all contain it.
WITH RECURSIVE contents AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
subsets(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM contents
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM subsets
    JOIN contents USING (order_id)
    WHERE product_id > product_ids[-1]
),
total AS (SELECT count(DISTINCT order_id) FROM contents)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets, count(*) / (FROM total) AS support
FROM subsets
WHERE len(product_ids) > 1
GROUP BY product_ids
HAVING count(*) >= 5 AND 500 * count(*) >= (FROM total)
