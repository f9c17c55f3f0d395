-- One row per order with its item and payment totals and its latest rating.
SELECT
    o.order_id,
    o.customer_id,
    o.order_date,
    i.*,
    p.*,
    (
        SELECT rating FROM stg_feedback WHERE order_id = o.order_id
        ORDER BY feedback_date DESC NULLS LAST, feedback_id DESC LIMIT 1
    ) AS rating
FROM stg_orders o,
LATERAL (
    SELECT
        count(*) AS items,
        count(DISTINCT seller_id) AS sellers,
        coalesce(sum(price), 0)::VARCHAR::DOUBLE AS goods_value,
        coalesce(sum(freight_value), 0)::VARCHAR::DOUBLE AS freight_value
    FROM stg_order_items WHERE order_id = o.order_id
) i,
LATERAL (
    SELECT count(*) AS payments, coalesce(sum(payment_value), 0)::VARCHAR::DOUBLE AS paid_value
    FROM stg_payments WHERE order_id = o.order_id
) p
