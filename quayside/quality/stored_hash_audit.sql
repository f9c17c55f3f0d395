-- Rows whose stored fingerprint is missing or is not that of their values.
WITH hashed AS (
    SELECT 'sellers' AS table_name, seller_id AS key_id, 0 AS key_no, md5_hash AS stored_hash,
        md5(concat(seller_id, seller_zip_code_prefix, seller_city, seller_state)) AS expected_hash
    FROM stg_sellers
    UNION ALL
    SELECT 'payments', order_id, payment_sequential, md5_hash,
        md5(concat(order_id, payment_sequential, payment_type, payment_installments, payment_value::VARCHAR::DOUBLE))
    FROM stg_payments
    UNION ALL
    SELECT 'feedback', feedback_id, 0, md5_hash,
        md5(concat(feedback_id, order_id, customer_id, rating, comments, strftime(feedback_date, '%Y-%m-%d %H:%M:%S')))
    FROM stg_feedback
)
SELECT table_name, key_id, key_no, if(stored_hash IS NULL, 'missing', 'differs') AS finding, stored_hash, expected_hash
FROM hashed
WHERE stored_hash IS DISTINCT FROM expected_hash
