-- Each export line as a typed order, or with the reason why it is none.
WITH lines AS (
    SELECT DISTINCT line_id, exported_at, if(json_valid(doc) AND doc SIMILAR TO '(?s)\s*\{.*', doc, NULL) AS body
    FROM order_documents
),
typed AS (
    SELECT
        line_id,
        exported_at,
        body,
        body ->> '_id' AS _id,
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
checked AS (
    SELECT
        line_id,
        CASE
            WHEN body IS NULL THEN 'not_object'
            WHEN order_id IS NULL THEN 'bad_order_id'
            WHEN created_at IS NULL THEN 'bad_created_at'
        END AS reject_reason,
        * EXCLUDE (line_id, exported_at, body)
    FROM typed
)
SELECT * FROM checked WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM checked WHERE reject_reason IS NOT NULL
