-- The desktop sessions from paid search.
SELECT *
FROM website_sessions
WHERE device_type = 'desktop' AND (utm_source, utm_campaign) = ('gsearch', 'nonbrand')
