-- The paid sessions after the last one that saw the old landing page.
WITH valued AS (
    SELECT website_session_id
    FROM website_sessions
    WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand') AND created_at < TIMESTAMP '2012-11-27'
),
last_control AS (
    SELECT max(website_session_id) AS id
    FROM valued
    JOIN website_pageviews USING (website_session_id)
    WHERE pageview_url = '/home'
)
SELECT count(*) AS sessions_since_test
FROM valued
WHERE website_session_id > (FROM last_control)
