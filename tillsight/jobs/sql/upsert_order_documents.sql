-- The newest document of each exported order, and the table's row of every other order.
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
SELECT * FROM newest
UNION ALL BY NAME
SELECT * FROM shop_orders ANTI JOIN newest USING (order_id)
