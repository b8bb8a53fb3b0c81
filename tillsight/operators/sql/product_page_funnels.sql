-- For each product, the sessions that saw its page and the steps that they saw afterwards.
WITH entries AS (
    SELECT product_id, website_session_id, min(website_pageview_id) AS entry
    FROM website_pageviews JOIN product_pages ON page_url = pageview_url
    GROUP BY ALL
),
steps AS (
    SELECT
        product_id,
        count(DISTINCT website_session_id) FILTER (pageview_url = '/cart') AS cart,
        count(DISTINCT website_session_id) FILTER (pageview_url = '/shipping') AS shipping,
        count(DISTINCT website_session_id) FILTER (pageview_url IN ('/billing', '/billing-2')) AS billing,
        count(DISTINCT website_session_id) FILTER (pageview_url = '/thank-you-for-your-order') AS thanks
    FROM entries JOIN website_pageviews USING (website_session_id)
    WHERE website_pageview_id > entry
    GROUP BY ALL
),
counts AS (
    SELECT
        product_id, product_name, count(DISTINCT website_session_id) AS sessions,
        coalesce(cart, 0) AS to_cart, coalesce(shipping, 0) AS to_shipping,
        coalesce(billing, 0) AS to_billing, coalesce(thanks, 0) AS to_thankyou,
        count(DISTINCT website_session_id) FILTER (order_id IS NOT NULL) AS buyers,
        count(DISTINCT website_session_id) FILTER (primary_product_id = product_id) AS product_buyers
    FROM products
    LEFT JOIN steps USING (product_id)
    LEFT JOIN entries USING (product_id)
    LEFT JOIN shop_orders USING (website_session_id)
    GROUP BY ALL
)
SELECT
    *,
    round((to_cart / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS product_click_rt,
    round((to_shipping / nullif(to_cart, 0))::DECIMAL(28, 12), 4) AS cart_click_rt,
    round((to_billing / nullif(to_shipping, 0))::DECIMAL(28, 12), 4) AS shipping_click_rt,
    round((to_thankyou / nullif(to_billing, 0))::DECIMAL(28, 12), 4) AS billing_click_rt,
    round((buyers / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS conv_rate
FROM counts
