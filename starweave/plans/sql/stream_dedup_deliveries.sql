SELECT DISTINCT * FROM (
  SELECT 1 AS source, order_id, arrived_at, order_created_date, order_completion_date, order_status FROM market_wide
  UNION ALL SELECT 2, order_id, arrived_at, order_created_date, order_completion_date, order_status FROM orders_customers
  UNION ALL SELECT 3, order_id, arrived_at, order_created_date, order_completion_date, order_status FROM market_orders
  UNION ALL SELECT 4, order_id, arrived_at, order_created_date, order_completion_date, order_status FROM external_orders)
