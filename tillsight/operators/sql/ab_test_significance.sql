-- A pooled two-proportion z-test of conversion for the landing and the billing test.
WITH tested AS (
    SELECT website_session_id
    FROM website_sessions
    WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand')
        AND created_at > TIMESTAMP '2012-06-19'
        AND created_at < TIMESTAMP '2012-07-28'
),
exposures AS (
    SELECT 'lander' AS test_name, website_session_id, website_pageview_id, pageview_url = '/lander-1' AS treated
    FROM website_pageviews
    WHERE pageview_url IN ('/home', '/lander-1') AND website_session_id IN (FROM tested)
    UNION ALL
    SELECT 'billing', website_session_id, website_pageview_id, pageview_url = '/billing-2'
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
        AND created_at > TIMESTAMP '2012-09-10'
        AND created_at < TIMESTAMP '2012-11-10'
),
arms AS (
    SELECT test_name, arg_min(treated, website_pageview_id) AS treated, count(order_id) > 0 AS bought
    FROM exposures
    LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY test_name, website_session_id
),
totals AS (
    SELECT
        test_name,
        count(*) FILTER (NOT treated) AS control_sessions,
        count(*) FILTER (NOT treated AND bought) AS control_buyers,
        count(*) FILTER (treated) AS treatment_sessions,
        count(*) FILTER (treated AND bought) AS treatment_buyers,
        avg(bought::INT) FILTER (treated) - avg(bought::INT) FILTER (NOT treated) AS lift,
        avg(bought::INT) AS pooled
    FROM (VALUES ('lander'), ('billing')) AS tests(test_name)
    LEFT JOIN arms USING (test_name)
    GROUP BY test_name
)
SELECT
    * EXCLUDE (pooled),
    lift / sqrt(nullif(pooled * (1 - pooled), 0) * (1 / control_sessions + 1 / treatment_sessions)) AS z_score,
    abs(z_score) > 1.96 AS significant
FROM totals
