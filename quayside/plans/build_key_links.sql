WITH mentions (link, order_key, customer_key, product_key, seller_key, loaded_at) AS (
    SELECT 'order_customer', md5(order_id), md5(customer_id), '', '', dv_load_timestamp FROM stg_orders
    UNION ALL SELECT 'order_customer', md5(order_id), md5(customer_id), '', '', dv_load_timestamp FROM stg_feedback
    UNION ALL SELECT 'order_product', md5(order_id), '', md5(product_id), '', dv_load_timestamp FROM stg_orders
    UNION ALL SELECT 'order_product', md5(order_id), '', md5(product_id), '', dv_load_timestamp FROM stg_order_items
    UNION ALL SELECT 'sale', md5(order_id), '', md5(product_id), md5(seller_id), dv_load_timestamp FROM stg_order_items
)
SELECT link, order_key, customer_key, product_key, seller_key, count(*) AS mentions, min(loaded_at) AS first_loaded_at
FROM mentions
WHERE order_key || customer_key || product_key || seller_key IS NOT NULL
GROUP BY ALL
