-- Customers who order again, by month of first order and months since.
WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM stg_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date::DATE)::INT AS months_later,
    count(DISTINCT customer_id) AS customers,
    count(*) AS order_count,
    cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
