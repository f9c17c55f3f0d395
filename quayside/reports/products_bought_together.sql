-- Pairs of products that share at least two orders.
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sold_in
    FROM (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE product_id IS NOT NULL)
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_orders,
    a.sold_in AS orders_a,
    b.sold_in AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.sold_in * b.sold_in) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.sold_in, b.sold_in
HAVING count(*) >= 2
