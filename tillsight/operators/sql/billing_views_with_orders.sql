-- Each billing view of the test with each order of its session.
WITH seen AS (
    SELECT website_session_id, pageview_url AS billing_version_seen
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
        AND created_at > TIMESTAMP '2012-09-10'
        AND created_at < TIMESTAMP '2012-11-10'
)
SELECT seen.*, order_id, price_usd
FROM seen
LEFT JOIN shop_orders USING (website_session_id)
