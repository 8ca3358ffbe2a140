SELECT * EXCLUDE (updated_at) FROM typed_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, NULL FROM stg_orders ANTI JOIN typed_updates USING (order_id)
