-- Every order, product, seller and customer id in staging, once.
WITH mentioned AS (
    SELECT unnest(['order', 'product', 'customer']) AS hub, unnest([order_id, product_id, customer_id]) AS business_key,
        dv_load_timestamp AS loaded_at
    FROM stg_orders
    UNION ALL
    SELECT unnest(['order', 'product', 'seller']), unnest([order_id, product_id, seller_id]), dv_load_timestamp
    FROM stg_order_items
    UNION ALL SELECT unnest(['order', 'customer']), unnest([order_id, customer_id]), dv_load_timestamp FROM stg_feedback
    UNION ALL SELECT 'order', order_id, NULL FROM stg_payments
    UNION ALL SELECT 'product', product_id, NULL FROM stg_products
    UNION ALL SELECT 'seller', seller_id, NULL FROM stg_sellers
)
SELECT hub, business_key, md5(business_key) AS hash_key, count(*) AS mentions, min(loaded_at) AS first_loaded_at
FROM mentioned
WHERE business_key IS NOT NULL
GROUP BY ALL
