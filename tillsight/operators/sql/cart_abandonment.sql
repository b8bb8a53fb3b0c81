-- By week and device, the sessions that saw the cart, those without an order, and where they stopped.
WITH carts AS (
    SELECT
        website_session_id,
        website_session_id NOT IN (SELECT website_session_id FROM shop_orders WHERE website_session_id NOTNULL) AS lost,
        bool_or(pageview_url = '/shipping') AS shipping,
        bool_or(pageview_url IN ('/billing', '/billing-2')) AS billing
    FROM website_pageviews
    GROUP BY website_session_id
    HAVING bool_or(pageview_url = '/cart')
)
SELECT
    date_trunc('week', created_at)::DATE AS week_start,
    device_type,
    count(*) AS cart_sessions,
    count(*) FILTER (lost) AS abandoned,
    count(*) FILTER (lost AND NOT billing AND NOT shipping) AS left_at_cart,
    count(*) FILTER (lost AND NOT billing AND shipping) AS left_at_shipping,
    count(*) FILTER (lost AND billing) AS left_at_billing,
    round((abandoned / nullif(cart_sessions, 0))::DECIMAL(28, 12), 4) AS abandonment_rate
FROM website_sessions
JOIN carts USING (website_session_id)
GROUP BY week_start, device_type
