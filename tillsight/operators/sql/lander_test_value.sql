-- The landing test's lift in conversion times the paid sessions since the old page was retired.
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
        count(DISTINCT website_session_id) AS sessions,
        count(order_id) AS orders,
        round((orders / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS conv_rate
    FROM first_views
    LEFT JOIN shop_orders USING (website_session_id)
    WHERE landing_page IN ('/home', '/lander-1')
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
        (FROM test_start) AS first_test_pv,
        max(conv_rate) FILTER (landing_page = '/home') AS control_rate,
        max(conv_rate) FILTER (landing_page = '/lander-1') AS treatment_rate,
        treatment_rate - control_rate AS lift,
        (FROM last_control) AS last_control_session_id,
        (SELECT count(*) FROM valued WHERE website_session_id > (FROM last_control)) AS sessions_since_test
    FROM pages
)
SELECT *, lift * sessions_since_test AS incremental_orders, incremental_orders * 0.25 AS incremental_orders_per_month
FROM figures
