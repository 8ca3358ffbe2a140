WITH people AS (
    SELECT customer_unique_id,
           (max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE))::INT
               AS recency_days,
           count(*) AS frequency, sum(order_value) AS monetary
    FROM fct_orders
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
          (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
          (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM people
