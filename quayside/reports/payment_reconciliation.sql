-- Orders whose payments differ from their items' price and freight.
WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due FROM stg_order_items GROUP BY ALL
), receipts AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS received FROM stg_payments GROUP BY ALL
)
SELECT
    order_id,
    CASE
        WHEN received IS NULL THEN 'no_payment'
        WHEN due IS NULL THEN 'no_items'
        WHEN received < due THEN 'underpaid'
        ELSE 'overpaid'
    END AS finding,
    coalesce(due, 0)::VARCHAR::DOUBLE AS billed,
    coalesce(received, 0)::VARCHAR::DOUBLE AS paid,
    (coalesce(received, 0) - coalesce(due, 0))::VARCHAR::DOUBLE AS difference
FROM bills FULL JOIN receipts USING (order_id)
WHERE due IS DISTINCT FROM received
