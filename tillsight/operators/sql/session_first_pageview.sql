-- Each paid session's first view since the landing test began.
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
)
SELECT website_session_id, min_pageview_id
FROM first_views
