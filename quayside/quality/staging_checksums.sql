-- Order-independent checksums of keys and fingerprints, per table and key bucket.
WITH keyed AS (
    SELECT 'users' AS table_name, user_name AS key_id, 0 AS key_no, md5_hash FROM stg_users
    UNION ALL SELECT 'sellers', seller_id, 0, md5_hash FROM stg_sellers
    UNION ALL SELECT 'products', product_id, 0, md5_hash FROM stg_products
    UNION ALL SELECT 'orders', order_id, 0, md5_hash FROM stg_orders
    UNION ALL SELECT 'order_items', order_id, order_item_id, md5_hash FROM stg_order_items
    UNION ALL SELECT 'payments', order_id, payment_sequential, md5_hash FROM stg_payments
    UNION ALL SELECT 'feedback', feedback_id, 0, md5_hash FROM stg_feedback
)
SELECT
    table_name,
    left(md5(key_id), 2) AS key_bucket,
    count(*) AS row_count,
    count(*) - count(md5_hash) AS unhashed_rows,
    sum(('0x' || left(md5(key_id || '|' || key_no || '|' || coalesce(md5_hash, '')), 8))::BIGINT)::BIGINT AS checksum
FROM keyed
GROUP BY ALL
