-- Per quarter and channel, the share of session-order pairs that have an order.
WITH pairs AS (
    SELECT
        visit.created_at,
        (order_id IS NOT NULL)::INT AS ordered,
        (utm_source, utm_campaign) = ('gsearch', 'nonbrand') AS gsearch_nonbrand,
        (utm_source, utm_campaign) = ('bsearch', 'nonbrand') AS bsearch_nonbrand,
        utm_campaign = 'brand' AS brand_search,
        utm_source IS NULL AND http_referer IS NOT NULL AS organic_search,
        coalesce(utm_source, http_referer) IS NULL AS direct_type_in
    FROM website_sessions AS visit
    LEFT JOIN shop_orders USING (website_session_id)
)
SELECT
    year(created_at)::INT AS year,
    quarter(created_at)::INT AS quarter,
    round((avg(ordered) FILTER (gsearch_nonbrand))::DECIMAL(28, 12), 4) AS gsearch_nonbrand_conv_rate,
    round((avg(ordered) FILTER (bsearch_nonbrand))::DECIMAL(28, 12), 4) AS bsearch_nonbrand_conv_rate,
    round((avg(ordered) FILTER (brand_search))::DECIMAL(28, 12), 4) AS brand_search_conv_rate,
    round((avg(ordered) FILTER (organic_search))::DECIMAL(28, 12), 4) AS organic_search_conv_rate,
    round((avg(ordered) FILTER (direct_type_in))::DECIMAL(28, 12), 4) AS direct_type_in_conv_rate
FROM pairs
GROUP BY year, quarter
ORDER BY year, quarter
