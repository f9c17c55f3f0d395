-- Payments with their missing fingerprints filled in.
SELECT
    * EXCLUDE (md5_hash),
    coalesce(md5_hash, md5(concat(order_id, payment_sequential, payment_type, payment_installments, payment_value)))
        AS md5_hash,
    md5_hash IS NULL AS was_filled
FROM (SELECT * REPLACE (payment_value::VARCHAR::DOUBLE AS payment_value) FROM stg_payments)
