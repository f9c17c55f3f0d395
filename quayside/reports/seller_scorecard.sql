-- Sales, reviews and rank within the state for every seller.
SELECT
    s.seller_id,
    s.seller_state,
    items,
    order_count,
    exact_revenue::VARCHAR::DOUBLE AS revenue,
    reviews,
    avg_rating,
    (rank() OVER (PARTITION BY s.seller_state ORDER BY exact_revenue DESC))::INT AS state_rank
FROM stg_sellers s,
LATERAL (
    SELECT count(*) AS items, count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0) AS exact_revenue
    FROM stg_order_items WHERE seller_id = s.seller_id
),
LATERAL (
    SELECT count(*) AS reviews, avg(rating) AS avg_rating
    FROM stg_feedback JOIN (SELECT DISTINCT seller_id, order_id FROM stg_order_items) USING (order_id)
    WHERE rating BETWEEN 1 AND 5 AND seller_id = s.seller_id
)
