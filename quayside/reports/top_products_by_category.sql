-- The ten products of each category with the most units sold.
WITH sales AS (
    SELECT
        coalesce(product_category_name, 'unknown') AS category,
        product_id,
        count(*) AS units,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(price), 0)::VARCHAR::DOUBLE AS revenue
    FROM stg_order_items JOIN stg_products USING (product_id)
    GROUP BY ALL
)
SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id))::INT AS sales_rank,
    * EXCLUDE (category)
FROM sales
QUALIFY sales_rank <= 10
