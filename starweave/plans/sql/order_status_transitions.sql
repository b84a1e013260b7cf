, d AS (
  SELECT DISTINCT * FROM (
    SELECT 1 AS source, order_id, arrived_at, order_status FROM market_wide
    UNION ALL SELECT 2, order_id, arrived_at, order_status FROM orders_customers
    UNION ALL SELECT 3, order_id, arrived_at, order_status FROM market_orders
    UNION ALL SELECT 4, order_id, arrived_at, order_status FROM external_orders)
),
t AS (
  SELECT source, order_id, lag(order_status) OVER w AS from_status, order_status AS to_status,
         row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY source, order_id ORDER BY arrived_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT (source, order_id)) AS orders
FROM t WHERE rn > 1 GROUP BY from_status, to_status
