SELECT * FROM kpi_levels WHERE level <> 'month' AND total_orders > 0
