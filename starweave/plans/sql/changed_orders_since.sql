SELECT order_id, customer_id, craftsman_id, product_id, strftime(order_created_date, '%Y-%m') AS report_period, last_change
FROM last_changes WHERE last_change > TIMESTAMP '2025-07-01 00:00:00'
