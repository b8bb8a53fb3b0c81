-- Each session with each of its orders placed within an hour of its start.
SELECT
    visit.website_session_id,
    order_id,
    visit.created_at AS session_at,
    utm_source,
    purchase.created_at AS ordered_at,
    price_usd
FROM website_sessions AS visit
LEFT JOIN shop_orders AS purchase
    ON purchase.website_session_id = visit.website_session_id
    AND purchase.created_at BETWEEN visit.created_at AND visit.created_at + INTERVAL 1 HOUR
