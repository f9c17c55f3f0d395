-- Ids that point to no parent row.
WITH pointers AS (
    SELECT 'order_items' AS table_name, 'order_id' AS column_name, order_id AS id FROM stg_order_items
    UNION ALL SELECT 'payments', 'order_id', order_id FROM stg_payments
    UNION ALL SELECT 'feedback', 'order_id', order_id FROM stg_feedback
    UNION ALL SELECT 'orders', 'product_id', product_id FROM stg_orders
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM stg_order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM stg_order_items
), parents AS (
    SELECT 'order_id' AS column_name, order_id AS id FROM stg_orders
    UNION ALL SELECT 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'seller_id', seller_id FROM stg_sellers
)
SELECT table_name, column_name, id AS missing_id, count(*) AS referring_rows
FROM pointers ANTI JOIN parents USING (column_name, id)
WHERE id IS NOT NULL
GROUP BY ALL
