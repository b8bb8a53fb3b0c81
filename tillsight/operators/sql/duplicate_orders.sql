-- The orders of a known customer or session that equal one with a lower id in every other column.
SELECT order_id, min(order_id) OVER alike AS duplicate_of, created_at, price_usd
FROM shop_orders
WHERE user_id IS NOT NULL OR website_session_id IS NOT NULL
WINDOW alike AS (
    PARTITION BY created_at, website_session_id, user_id, primary_product_id, items_purchased, price_usd, cogs_usd
)
QUALIFY order_id <> duplicate_of
