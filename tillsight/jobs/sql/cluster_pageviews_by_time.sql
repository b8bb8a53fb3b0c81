-- The rows of the log per date, with their ranges of time and id.
SELECT
    created_at::DATE AS view_date,
    count(*) AS pageview_rows,
    min(created_at) AS first_at,
    max(created_at) AS last_at,
    min(website_pageview_id) AS min_pageview_id,
    max(website_pageview_id) AS max_pageview_id
FROM website_pageviews
GROUP BY ALL
