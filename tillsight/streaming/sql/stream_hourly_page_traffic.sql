-- Distinct views and sessions per clock hour and page.
SELECT
    date_trunc('hour', created_at) AS hour_start,
    pageview_url,
    count(DISTINCT website_pageview_id) AS pageviews,
    count(DISTINCT website_session_id) AS sessions
FROM website_pageviews
GROUP BY ALL
