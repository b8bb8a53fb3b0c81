-- Each session's landing page, time span, furthest purchase step, and when it first saw that step.
WITH steps(pageview_url, step) AS (
    VALUES
        ('/products', 1), ('/the-original-mr-fuzzy', 2), ('/cart', 3), ('/shipping', 4),
        ('/billing', 5), ('/billing-2', 5), ('/thank-you-for-your-order', 6)
)
SELECT
    website_session_id,
    first(pageview_url ORDER BY website_pageview_id) AS landing_page,
    min(created_at) AS first_at,
    max(created_at) AS last_at,
    coalesce(max(step), 0) AS furthest_step,
    first(created_at ORDER BY step DESC, created_at) FILTER (step IS NOT NULL) AS furthest_step_at
FROM website_pageviews
LEFT JOIN steps USING (pageview_url)
GROUP BY ALL
