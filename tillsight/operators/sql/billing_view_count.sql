-- The views of either billing page in the month on which the test is valued.
SELECT count(*) AS billing_sessions_past_month
FROM website_pageviews
WHERE pageview_url IN ('/billing', '/billing-2')
    AND created_at BETWEEN TIMESTAMP '2012-10-27' AND TIMESTAMP '2012-11-27'
