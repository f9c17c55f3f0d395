-- Hours from business date to last load, per table and load day.
WITH lags AS (
    SELECT 'orders' AS table_name, dv_load_timestamp::DATE AS load_date,
        (epoch_us(dv_load_timestamp) - epoch_us(order_date)) / 3600e6 AS hours
    FROM stg_orders
    UNION ALL
    SELECT 'feedback', dv_load_timestamp::DATE, (epoch_us(dv_load_timestamp) - epoch_us(feedback_date)) / 3600e6
    FROM stg_feedback
)
SELECT
    table_name,
    load_date,
    count(*) AS row_count,
    count(*) FILTER (hours > 24) AS late_rows,
    median(hours) AS median_lag_hours,
    max(hours) AS max_lag_hours
FROM lags
WHERE hours IS NOT NULL
GROUP BY ALL
