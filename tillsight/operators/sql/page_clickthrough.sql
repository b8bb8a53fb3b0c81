-- By month, the sessions that saw the product list, had a later view, and ordered.
WITH list_views AS (
    SELECT *, website_pageview_id < max(website_pageview_id) OVER (PARTITION BY website_session_id) AS went_on
    FROM website_pageviews
    QUALIFY pageview_url = '/products'
)
SELECT
    year(list_views.created_at)::INT AS year,
    month(list_views.created_at)::INT AS month,
    count(DISTINCT website_session_id) AS sessions_to_product_page,
    count(DISTINCT website_session_id) FILTER (went_on) AS clicked_to_next_page,
    round((clicked_to_next_page / nullif(sessions_to_product_page, 0))::DECIMAL(28, 12), 4) AS clickthrough_rate,
    count(DISTINCT order_id) AS orders,
    round((orders / nullif(sessions_to_product_page, 0))::DECIMAL(28, 12), 4) AS products_to_order_rate
FROM list_views
LEFT JOIN shop_orders USING (website_session_id)
GROUP BY year, month
