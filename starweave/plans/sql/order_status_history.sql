, d AS (
  SELECT DISTINCT * FROM (
    SELECT 1 AS source, order_id, arrived_at, order_status FROM market_wide
    UNION ALL SELECT 2, order_id, arrived_at, order_status FROM orders_customers
    UNION ALL SELECT 3, order_id, arrived_at, order_status FROM market_orders
    UNION ALL SELECT 4, order_id, arrived_at, order_status FROM external_orders)
),
h AS (
  SELECT source, order_id, list(order_status ORDER BY arrived_at) AS statuses,
         min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
  FROM d GROUP BY source, order_id
)
SELECT source, order_id, statuses, CAST(len(statuses) AS INTEGER) AS deliveries, first_arrived_at, last_arrived_at,
       statuses[len(statuses)] AS latest_status
FROM h
