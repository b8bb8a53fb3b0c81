-- The orders that are missing from one store, or whose newest document differs from the table.
WITH lines AS (
    SELECT DISTINCT line_id, exported_at, if(json_valid(doc) AND doc SIMILAR TO '(?s)\s*\{.*', doc, NULL) AS body
    FROM order_documents
),
typed AS (
    SELECT
        line_id,
        exported_at,
        body,
        try_cast(regexp_extract(body ->> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
        try_cast(regexp_extract(body ->> 'created_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
            AS created_at,
        try_cast(regexp_extract(body ->> 'website_session_id', '^-?\d+$') AS BIGINT) AS website_session_id,
        try_cast(regexp_extract(body ->> 'user_id', '^-?\d+$') AS BIGINT) AS user_id,
        try_cast(regexp_extract(body ->> 'primary_product_id', '^-?\d+$') AS BIGINT) AS primary_product_id,
        try_cast(regexp_extract(body ->> 'items_purchased', '^-?\d+$') AS BIGINT) AS items_purchased,
        try_cast(body ->> 'price_usd' AS DECIMAL(12, 2)) AS price_usd,
        try_cast(body ->> 'cogs_usd' AS DECIMAL(12, 2)) AS cogs_usd
    FROM lines
),
newest AS (
    SELECT * EXCLUDE (line_id, exported_at, body), line_id AS source_line_id
    FROM typed
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT
    order_id,
    CASE
        WHEN newest.order_id IS NULL THEN 'only_table'
        WHEN stored.order_id IS NULL THEN 'only_documents'
        ELSE 'different'
    END AS status,
    list_filter(
        [
            if(stored.cogs_usd IS DISTINCT FROM newest.cogs_usd, 'cogs_usd', NULL),
            if(stored.created_at IS DISTINCT FROM newest.created_at, 'created_at', NULL),
            if(stored.items_purchased IS DISTINCT FROM newest.items_purchased, 'items_purchased', NULL),
            if(stored.price_usd IS DISTINCT FROM newest.price_usd, 'price_usd', NULL),
            if(stored.primary_product_id IS DISTINCT FROM newest.primary_product_id, 'primary_product_id', NULL),
            if(stored.user_id IS DISTINCT FROM newest.user_id, 'user_id', NULL),
            if(stored.website_session_id IS DISTINCT FROM newest.website_session_id, 'website_session_id', NULL)
        ],
        lambda name: name IS NOT NULL AND stored.order_id = newest.order_id
    ) AS differing_fields
FROM shop_orders AS stored
FULL JOIN newest USING (order_id)
WHERE status <> 'different' OR len(differing_fields) > 0
