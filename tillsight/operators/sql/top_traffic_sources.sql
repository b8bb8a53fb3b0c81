-- The sessions of the first weeks per source, campaign and referer.
SELECT utm_source, utm_campaign, http_referer, count(*) AS number_of_sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-04-12'
GROUP BY ALL
ORDER BY count(*) DESC
