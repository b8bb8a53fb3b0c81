-- The moves from each page to the session's next page, or to null at its end.
WITH followed AS (
    SELECT
        website_session_id,
        pageview_url AS from_url,
        lead(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS to_url
    FROM (SELECT DISTINCT * FROM website_pageviews WHERE pageview_url IS NOT NULL)
)
SELECT
    from_url,
    to_url,
    count(*) AS moves,
    count(DISTINCT website_session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM followed
GROUP BY from_url, to_url
