SELECT 'payment_type' AS column_name, payment_type AS raw_value, count(*) AS row_count,
       (row_number() OVER (ORDER BY count(*) DESC, payment_type NULLS LAST))::INT AS position
FROM raw_order_payments GROUP BY payment_type
UNION ALL
SELECT 'payment_installments', payment_installments, count(*),
       (row_number() OVER (
           ORDER BY if(abs(number) < 1e38, number, NULL) NULLS LAST, payment_installments NULLS LAST
       ))::INT
FROM (SELECT payment_installments, round(read_number(payment_installments)) AS number FROM raw_order_payments)
GROUP BY payment_installments, number
