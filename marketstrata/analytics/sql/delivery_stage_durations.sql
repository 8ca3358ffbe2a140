WITH steps(order_id, customer_id, order_status, purchased, approved, shipped, delivered) AS (
    SELECT * FROM stg_orders
), durations AS (
    SELECT date_trunc('month', purchased)::DATE AS purchase_month, stage,
           list_sort(list((epoch_us(finish) - epoch_us(start)) / 3600e6)) AS hours
    FROM steps, LATERAL (VALUES
        ('approval', purchased, approved), ('handover', approved, shipped),
        ('transit', shipped, delivered), ('total', purchased, delivered)
    ) stages(stage, start, finish)
    WHERE purchased IS NOT NULL AND finish >= start
    GROUP BY ALL
)
SELECT purchase_month, stage, len(hours) AS orders, list_avg(hours) AS mean_hours,
       hours[(len(hours) + 1) // 2] AS median_hours, hours[(9 * len(hours) + 9) // 10] AS p90_hours
FROM durations
