-- The funnel pages that each session of the landing test ever saw.
WITH tested AS (
    SELECT website_session_id
    FROM website_sessions
    WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand')
        AND created_at > TIMESTAMP '2012-06-19'
        AND created_at < TIMESTAMP '2012-07-28'
),
browsed AS (
    SELECT website_session_id, list(pageview_url) AS urls
    FROM tested
    LEFT JOIN website_pageviews USING (website_session_id)
    GROUP BY ALL
)
SELECT
    website_session_id,
    list_contains(urls, '/home')::INT AS saw_homepage,
    list_contains(urls, '/lander-1')::INT AS saw_custom_lander,
    list_contains(urls, '/products')::INT AS product_made_it,
    list_contains(urls, '/the-original-mr-fuzzy')::INT AS mrfuzzy_made_it,
    list_contains(urls, '/cart')::INT AS cart_made_it,
    list_contains(urls, '/shipping')::INT AS shipping_made_it,
    list_contains(urls, '/billing')::INT AS billing_made_it,
    list_contains(urls, '/thank-you-for-your-order')::INT AS thankyou_made_it
FROM browsed
