-- Sessions whose views, spelled as one letter per checkout step, contain the steps in order.
WITH steps(pageview_url, letter) AS (
    VALUES
        ('/products', 'p'), ('/cart', 'c'), ('/shipping', 's'),
        ('/billing', 'b'), ('/billing-2', 'b'), ('/thank-you-for-your-order', 't')
),
spelled AS (
    SELECT website_session_id, string_agg(letter, '' ORDER BY website_pageview_id) AS word
    FROM website_pageviews
    JOIN steps USING (pageview_url)
    GROUP BY ALL
)
SELECT
    year(created_at)::INT AS year,
    month(created_at)::INT AS month,
    device_type,
    count(*) AS sessions,
    count(*) FILTER (word LIKE '%p%') AS to_products,
    count(*) FILTER (word LIKE '%p%c%') AS to_cart,
    count(*) FILTER (word LIKE '%p%c%s%') AS to_shipping,
    count(*) FILTER (word LIKE '%p%c%s%b%') AS to_billing,
    count(*) FILTER (word LIKE '%p%c%s%b%t%') AS to_thankyou
FROM website_sessions
LEFT JOIN spelled USING (website_session_id)
GROUP BY ALL
