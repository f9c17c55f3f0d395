-- Nulls, empty strings, distinct values and the commonest value's rows for every data column.
WITH cells AS (
    SELECT 'users' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sellers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'feedback', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_feedback)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
), data_columns AS (
    SELECT substr(table_name, 5) AS table_name, column_name
    FROM information_schema.columns
    WHERE starts_with(table_name, 'stg_') AND column_name NOT IN ('md5_hash', 'dv_load_timestamp')
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empty_rows,
    count(cell) AS distinct_values,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows
FROM data_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
