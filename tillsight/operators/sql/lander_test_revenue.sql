-- The landing test's lift in revenue per session times the paid sessions since the old page was retired.
WITH test_start AS (
    SELECT min(website_pageview_id) FILTER (pageview_url = '/lander-1') AS first_test_pv
    FROM website_pageviews
),
paid AS (SELECT * FROM website_sessions WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand')),
first_views AS (
    SELECT website_session_id, website_pageview_id AS min_pageview_id, pageview_url AS landing_page
    FROM paid
    JOIN website_pageviews USING (website_session_id)
    WHERE paid.created_at < TIMESTAMP '2012-07-28' AND website_pageview_id >= (FROM test_start)
    QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) = 1
),
pages AS (
    SELECT
        landing_page,
        round((coalesce(sum(price_usd), 0) / count(DISTINCT website_session_id))::DECIMAL(28, 12), 6) AS revenue
    FROM first_views
    LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY landing_page
),
valued AS (
    SELECT website_session_id
    FROM website_sessions
    WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand') AND created_at < TIMESTAMP '2012-11-27'
),
last_control AS (
    SELECT max(website_session_id) AS id
    FROM valued
    JOIN website_pageviews USING (website_session_id)
    WHERE pageview_url = '/home'
),
figures AS (
    SELECT
        max(revenue) FILTER (landing_page = '/home') AS control_revenue,
        max(revenue) FILTER (landing_page = '/lander-1') AS treatment_revenue,
        treatment_revenue - control_revenue AS lift,
        (SELECT count(*) FROM valued WHERE website_session_id > (FROM last_control)) AS sessions_since_test
    FROM pages
)
SELECT *, round(lift * sessions_since_test, 2) AS incremental_revenue
FROM figures
