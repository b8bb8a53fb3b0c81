-- Per search term, its sessions and the shares that ended on it or have an order.
WITH views AS (
    SELECT
        *,
        split_part(pageview_url[len('/search?q=') + 1:], '&', 1) AS written,
        website_pageview_id = max(website_pageview_id) OVER (PARTITION BY website_session_id) AS is_last
    FROM website_pageviews
    WHERE pageview_url IS NOT NULL
),
searches AS (
    SELECT
        lower(trim(coalesce(try(url_decode(replace(written, '+', ' '))), written), ' ')) AS term,
        bool_or(is_last) AS exited,
        count(order_id) > 0 AS ordered
    FROM views
    LEFT JOIN shop_orders USING (website_session_id)
    WHERE starts_with(pageview_url, '/search?q=')
    GROUP BY website_session_id, term
)
SELECT
    term,
    count(*) AS sessions,
    round(avg(exited::INT)::DECIMAL(28, 12), 4) AS exit_rate,
    round(avg(ordered::INT)::DECIMAL(28, 12), 4) AS order_rate
FROM searches
GROUP BY term
