-- Every row of the log that shows the product list.
FROM website_pageviews
SELECT website_session_id, website_pageview_id, created_at AS saw_product_page_at
WHERE pageview_url = '/products'
