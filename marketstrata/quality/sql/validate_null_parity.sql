SELECT table_name, column_name, total_rows, null_count AS raw_nulls,
       ifnull(total_rows - typed_filled, null_count) AS staged_nulls,
       raw_nulls / nullif(total_rows, 0) AS raw_null_share, staged_nulls / nullif(total_rows, 0) AS staged_null_share,
       raw_nulls = staged_nulls AS passed
FROM profile_completeness LEFT JOIN validate_cast_loss USING (table_name, column_name)
WHERE column_name IN ('order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date',
                      'review_comment_title', 'review_comment_message', 'product_category_name')
