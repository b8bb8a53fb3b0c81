-- The highest id among the paid sessions that saw the old landing page.
WITH valued AS (
    SELECT website_session_id
    FROM website_sessions
    WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand') AND created_at < TIMESTAMP '2012-11-27'
)
SELECT max(website_session_id) AS most_recent_gsearch_nonbrand_home_pageview
FROM valued
JOIN website_pageviews USING (website_session_id)
WHERE pageview_url = '/home'
