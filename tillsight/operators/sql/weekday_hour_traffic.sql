-- Sessions and orders in each hour of the week, and sessions per date with that weekday.
WITH calendar AS (
    SELECT isodow(unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))) AS weekday
    FROM website_sessions
),
dates AS (SELECT weekday, count(*) AS date_count FROM calendar GROUP BY ALL),
week AS (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour FROM range(168)),
starts AS (SELECT website_session_id, isodow(created_at) AS weekday, hour(created_at) AS hour FROM website_sessions)
SELECT
    week.weekday,
    week.hour,
    count(DISTINCT website_session_id) AS sessions,
    count(order_id) AS orders,
    sessions / date_count AS avg_sessions,
    round((orders / nullif(sessions, 0))::DECIMAL(28, 12), 4) AS conv_rate
FROM week
LEFT JOIN dates USING (weekday)
LEFT JOIN starts USING (weekday, hour)
LEFT JOIN shop_orders USING (website_session_id)
GROUP BY week.weekday, week.hour, date_count
