-- The newest readable document of each exported session.
WITH lines AS (
    SELECT DISTINCT line_id, exported_at, if(json_valid(doc) AND doc SIMILAR TO '(?s)\s*\{.*', doc, NULL) AS body
    FROM session_documents
),
typed AS (
    SELECT
        line_id,
        exported_at,
        body,
        try_cast(regexp_extract(body ->> 'website_session_id', '^-?\d+$') AS BIGINT) AS website_session_id,
        try_cast(regexp_extract(body ->> 'created_at', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
            AS created_at,
        body ->> 'utm_source' AS utm_source,
        body ->> 'utm_campaign' AS utm_campaign,
        body ->> 'http_referer' AS http_referer,
        body ->> 'device_type' AS device_type,
        body ->> '_id' AS _id
    FROM lines
),
newest AS (
    SELECT * EXCLUDE (line_id, exported_at, body), line_id AS source_line_id
    FROM typed
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT * FROM newest
