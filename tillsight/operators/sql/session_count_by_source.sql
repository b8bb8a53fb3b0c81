-- Traffic sources by their sessions.
SELECT utm_source AS _id, count(*) AS count
FROM website_sessions
GROUP BY ALL
ORDER BY count DESC
