, d AS (
  SELECT DISTINCT * FROM (
    SELECT 1 AS source, order_id, arrived_at, order_status FROM market_wide
    UNION ALL SELECT 2, order_id, arrived_at, order_status FROM orders_customers
    UNION ALL SELECT 3, order_id, arrived_at, order_status FROM market_orders
    UNION ALL SELECT 4, order_id, arrived_at, order_status FROM external_orders)
),
l AS (
  SELECT source, order_id, order_status,
         row_number() OVER (PARTITION BY source, order_id ORDER BY arrived_at DESC, order_status DESC NULLS LAST) AS rn
  FROM d
)
SELECT source, order_status, count(*) AS orders FROM l WHERE rn = 1 GROUP BY source, order_status
