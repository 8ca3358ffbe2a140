SELECT order_id, payment_sequential, trim(payment_type, ' ') AS payment_type,
       read_integer(payment_installments) AS payment_installments, read_money(payment_value) AS payment_value
FROM raw_order_payments
