SELECT cells['order_id'] AS order_id, cells['customer_id'] AS customer_id, cells['order_status'] AS order_status,
       cells['order_purchase_timestamp'] AS order_purchase_timestamp,
       cells['order_approved_at'] AS order_approved_at,
       cells['order_delivered_carrier_date'] AS order_delivered_carrier_date,
       cells['order_delivered_customer_date'] AS order_delivered_customer_date,
       cells['order_estimated_delivery_date'] AS order_estimated_delivery_date, file_path AS source_file
FROM loaded_records WHERE table_name = 'raw_orders'
