-- Each view of the landing test's sessions, flagged by funnel page.
WITH tested AS (
    SELECT website_session_id
    FROM website_sessions
    WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand')
        AND created_at > TIMESTAMP '2012-06-19'
        AND created_at < TIMESTAMP '2012-07-28'
)
SELECT
    website_session_id,
    pageview_url,
    if(pageview_url = '/home', 1, 0) AS homepage,
    if(pageview_url = '/lander-1', 1, 0) AS custom_lander,
    if(pageview_url = '/products', 1, 0) AS products_page,
    if(pageview_url = '/the-original-mr-fuzzy', 1, 0) AS mrfuzzy_page,
    if(pageview_url = '/cart', 1, 0) AS cart_page,
    if(pageview_url = '/shipping', 1, 0) AS shipping_page,
    if(pageview_url = '/billing', 1, 0) AS billing_page,
    if(pageview_url = '/thank-you-for-your-order', 1, 0) AS thankyou_page
FROM tested
LEFT JOIN website_pageviews USING (website_session_id)
ORDER BY website_session_id, created_at
