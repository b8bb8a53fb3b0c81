-- Each funnel step's sessions over those of the step before, per entry page.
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
),
counts AS (
    SELECT
        CASE
            WHEN list_contains(urls, '/home') THEN 'saw_homepage'
            WHEN list_contains(urls, '/lander-1') THEN 'saw_custom_lander'
            ELSE 'wrong logic'
        END AS segment,
        count(*) AS sessions,
        count(*) FILTER (list_contains(urls, '/products')) AS to_products,
        count(*) FILTER (list_contains(urls, '/the-original-mr-fuzzy')) AS to_mrfuzzy,
        count(*) FILTER (list_contains(urls, '/cart')) AS to_cart,
        count(*) FILTER (list_contains(urls, '/shipping')) AS to_shipping,
        count(*) FILTER (list_contains(urls, '/billing')) AS to_billing,
        count(*) FILTER (list_contains(urls, '/thank-you-for-your-order')) AS to_thankyou
    FROM browsed
    GROUP BY segment
)
SELECT
    segment,
    round((to_products / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS lander_click_rt,
    round((to_mrfuzzy / nullif(to_products, 0))::DECIMAL(28, 12), 4) AS products_click_rt,
    round((to_cart / nullif(to_mrfuzzy, 0))::DECIMAL(28, 12), 4) AS mrfuzzy_click_rt,
    round((to_shipping / nullif(to_cart, 0))::DECIMAL(28, 12), 4) AS cart_click_rt,
    round((to_billing / nullif(to_shipping, 0))::DECIMAL(28, 12), 4) AS shipping_click_rt,
    round((to_thankyou / nullif(to_billing, 0))::DECIMAL(28, 12), 4) AS billing_click_rt
FROM counts
