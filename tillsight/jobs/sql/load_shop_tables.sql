-- Each column of the six shop tables with its type, rows and nulls.
WITH filled AS (
    (UNPIVOT (
        SELECT 'website_sessions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM website_sessions
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE value_count)
    UNION ALL
    (UNPIVOT (
        SELECT 'website_pageviews' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM website_pageviews
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE value_count)
    UNION ALL
    (UNPIVOT (
        SELECT 'shop_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_orders
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE value_count)
    UNION ALL
    (UNPIVOT (
        SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_items
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE value_count)
    UNION ALL
    (UNPIVOT (
        SELECT 'order_item_refunds' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_item_refunds
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE value_count)
    UNION ALL
    (UNPIVOT (
        SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE value_count)
)
SELECT
    table_name,
    column_name,
    CASE data_type
        WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    row_count,
    row_count - value_count AS null_count
FROM filled
JOIN information_schema.columns USING (table_name, column_name)
