WITH activity AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp)::DATE AS month,
           min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM fct_orders WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS active_customers,
       cohort_size, active_customers / cohort_size AS retention_rate
FROM activity JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month, cohort_size
