-- The lowest id among the views of the new landing page.
SELECT min(website_pageview_id) FILTER (pageview_url = '/lander-1') AS first_test_pv
FROM website_pageviews
