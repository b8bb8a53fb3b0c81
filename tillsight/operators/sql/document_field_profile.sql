-- Per collection, top-level field and JSON type: the lines that hold it and those that lack the field.
WITH lines AS (
    SELECT 'orders' AS collection, line_id, doc FROM order_documents
    UNION
    SELECT 'sessions', line_id, doc FROM session_documents
),
objects AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY collection) AS line_count
    FROM lines
    WHERE json_valid(doc) AND doc SIMILAR TO '(?s)\s*\{.*'
),
fields AS (
    SELECT
        collection,
        line_count,
        unnest(json_keys(doc)) AS field_name,
        unnest(json_type(doc, '$.*')) AS stored_type
    FROM objects
),
counts AS (
    SELECT
        collection,
        field_name,
        CASE
            WHEN stored_type = 'VARCHAR' THEN 'string'
            WHEN stored_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(stored_type)
        END AS json_type,
        line_count,
        count(*) AS documents
    FROM fields
    GROUP BY ALL
)
SELECT
    * EXCLUDE (line_count),
    (line_count - sum(documents) OVER (PARTITION BY collection, field_name))::BIGINT AS missing
FROM counts
