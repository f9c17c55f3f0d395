-- Payments by order month and type.
WITH labelled AS (
    SELECT
        coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month,
        coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment_type,
        payment_value,
        payment_installments
    FROM stg_payments LEFT JOIN stg_orders USING (order_id)
)
SELECT
    order_month,
    payment_type,
    count(*) AS payments,
    coalesce(sum(payment_value), 0)::VARCHAR::DOUBLE AS total_value,
    count(*) / sum(count(*)) OVER (PARTITION BY order_month) AS payment_share,
    avg(payment_installments) FILTER (payment_installments >= 1) AS avg_installments
FROM labelled
GROUP BY order_month, payment_type
