WITH versions AS (
    SELECT * FROM typed_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY order_id, updated_at)
), changes AS (
    SELECT * FROM versions WINDOW feed AS (PARTITION BY order_id ORDER BY updated_at)
    QUALIFY row_number() OVER feed = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER feed
)
SELECT order_id, (row_number() OVER periods)::INT AS version, order_status, updated_at AS valid_from,
       lead(updated_at) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW periods AS (PARTITION BY order_id ORDER BY updated_at)
