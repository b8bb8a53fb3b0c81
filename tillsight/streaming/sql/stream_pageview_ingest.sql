-- Each pageview once.
SELECT DISTINCT *
FROM website_pageviews
