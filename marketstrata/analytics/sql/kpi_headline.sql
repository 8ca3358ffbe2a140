SELECT total_orders, delivered_orders, revenue, avg_ticket, late_rate, avg_review_score
FROM kpi_levels WHERE level = 'total'
