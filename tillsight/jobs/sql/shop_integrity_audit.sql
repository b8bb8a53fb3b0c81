-- The violations of each assumption on which the reports rest.
SELECT 'repeated_pageview' AS check_name, count(*) - count(DISTINCT website_pageview_id) AS violations
FROM website_pageviews
UNION ALL
SELECT 'pageview_unknown_session', count(DISTINCT website_pageview_id)
FROM website_pageviews ANTI JOIN website_sessions USING (website_session_id)
UNION ALL
SELECT 'session_without_pageview', count(*)
FROM website_sessions ANTI JOIN website_pageviews USING (website_session_id)
UNION ALL
SELECT 'session_many_orders', count(*)
FROM (SELECT 1 FROM shop_orders GROUP BY website_session_id HAVING count(website_session_id) > 1)
UNION ALL
SELECT 'order_unknown_session', count(website_session_id)
FROM shop_orders ANTI JOIN website_sessions USING (website_session_id)
UNION ALL
SELECT 'order_not_one_primary', count(*)
FROM shop_orders AS head
WHERE (SELECT count(*) FROM order_items WHERE order_id = head.order_id AND is_primary_item = 1) <> 1
UNION ALL
SELECT 'order_total_mismatch', count(*)
FROM shop_orders AS head
WHERE coalesce(price_usd, 0) <> coalesce((SELECT sum(price_usd) FROM order_items WHERE order_id = head.order_id), 0)
UNION ALL
SELECT 'item_unknown_order', count(*)
FROM order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'item_unknown_product', count(*)
FROM order_items ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'item_many_refunds', count(*)
FROM (SELECT 1 FROM order_item_refunds GROUP BY order_item_id HAVING count(*) > 1)
UNION ALL
SELECT 'refund_unknown_item', count(*)
FROM order_item_refunds ANTI JOIN order_items USING (order_item_id)
UNION ALL
SELECT 'refund_wrong_order', count(*)
FROM order_item_refunds AS refund JOIN order_items AS item USING (order_item_id)
WHERE refund.order_id <> item.order_id
