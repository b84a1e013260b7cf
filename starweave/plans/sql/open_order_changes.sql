-- Unfinished orders at two month ends that are new, changed or gone.
, d AS (
  SELECT 1 AS source, order_id, order_status, order_created_date, order_completion_date, arrived_at FROM market_wide
  UNION ALL SELECT 2, order_id, order_status, order_created_date, order_completion_date, arrived_at FROM orders_customers
  UNION ALL SELECT 3, order_id, order_status, order_created_date, order_completion_date, arrived_at FROM market_orders
  UNION ALL SELECT 4, order_id, order_status, order_created_date, order_completion_date, arrived_at FROM external_orders
),
a AS (SELECT * FROM d WHERE arrived_at <= TIMESTAMP '2025-02-28 23:59:59.999999'
      QUALIFY row_number() OVER (PARTITION BY source, order_id ORDER BY arrived_at DESC) = 1),
b AS (SELECT * FROM d WHERE arrived_at <= TIMESTAMP '2025-03-31 23:59:59.999999'
      QUALIFY row_number() OVER (PARTITION BY source, order_id ORDER BY arrived_at DESC) = 1),
j AS (
  SELECT b.source, b.order_id, a.order_status AS old_status, b.order_status AS new_status,
         coalesce(a.order_status <> 'done', false) AS was, coalesce(b.order_status <> 'done', false) AS is_now,
         (a.order_status, a.order_created_date, a.order_completion_date) IS DISTINCT FROM
         (b.order_status, b.order_created_date, b.order_completion_date) AS differs
  FROM b LEFT JOIN a ON a.source = b.source AND a.order_id = b.order_id
)
SELECT source, order_id, CASE WHEN was AND is_now THEN 'changed' WHEN is_now THEN 'new' ELSE 'gone' END AS change, old_status, new_status
FROM j WHERE was <> is_now OR (was AND differs)
