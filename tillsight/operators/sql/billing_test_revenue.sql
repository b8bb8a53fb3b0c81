-- Each billing page's revenue per session, with orders added per view and added once.
WITH seen AS (
    SELECT website_session_id, pageview_url AS billing_version_seen
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
        AND created_at > TIMESTAMP '2012-09-10'
        AND created_at < TIMESTAMP '2012-11-10'
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY website_session_id, billing_version_seen) AS nth FROM seen)
SELECT
    billing_version_seen,
    count(DISTINCT website_session_id) AS sessions,
    round((sum(price_usd) / nullif(sessions, 0))::DECIMAL(28, 12), 6) AS revenue_per_billing_page_seen,
    round((sum(price_usd) FILTER (nth = 1) / nullif(sessions, 0))::DECIMAL(28, 12), 6) AS revenue_per_session
FROM numbered
LEFT JOIN shop_orders USING (website_session_id)
GROUP BY billing_version_seen
