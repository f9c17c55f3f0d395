-- Sales by month and category, by month, and overall.
WITH labelled AS (
    SELECT
        coalesce(strftime(o.order_date, '%Y-%m'), 'unknown') AS sold_in,
        coalesce(p.product_category_name, 'unknown') AS kind,
        i.*
    FROM stg_order_items i
    LEFT JOIN stg_orders o ON o.order_id = i.order_id
    LEFT JOIN stg_products p ON p.product_id = i.product_id
)
SELECT
    CASE WHEN sold_in IS NULL THEN 'total' WHEN kind IS NULL THEN 'month' ELSE 'category' END AS grain,
    coalesce(sold_in, 'all') AS order_month,
    coalesce(kind, 'all') AS category,
    count(*) AS units,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::VARCHAR::DOUBLE AS revenue,
    coalesce(sum(freight_value), 0)::VARCHAR::DOUBLE AS freight
FROM labelled
GROUP BY ROLLUP (sold_in, kind)
