-- Every traffic source that occurs.
SELECT DISTINCT utm_source
FROM website_sessions
