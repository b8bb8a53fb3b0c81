-- The billing test's lift times a month's traffic, counting every view.
WITH seen AS (
    SELECT website_session_id, pageview_url AS billing_version_seen
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
        AND created_at > TIMESTAMP '2012-09-10'
        AND created_at < TIMESTAMP '2012-11-10'
),
pages AS (
    SELECT
        billing_version_seen AS url,
        round((sum(price_usd) / count(DISTINCT website_session_id))::DECIMAL(28, 12), 2) AS revenue
    FROM seen
    LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY url
),
month AS (
    SELECT count(*) AS billing_sessions_past_month
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
        AND created_at BETWEEN TIMESTAMP '2012-10-27' AND TIMESTAMP '2012-11-27'
),
figures AS (
    SELECT
        (SELECT revenue FROM pages WHERE url = '/billing') AS control_revenue,
        (SELECT revenue FROM pages WHERE url = '/billing-2') AS treatment_revenue,
        billing_sessions_past_month
    FROM month
)
SELECT
    control_revenue,
    treatment_revenue,
    treatment_revenue - control_revenue AS lift,
    billing_sessions_past_month,
    lift * billing_sessions_past_month AS test_value
FROM figures
