SELECT * EXCLUDE (level, order_status, customer_state, customer_city) FROM kpi_levels WHERE level = 'month'
