, raw AS (
  SELECT DISTINCT * FROM (
    SELECT 1 AS source, order_id, arrived_at, order_created_date FROM market_wide
    UNION ALL SELECT 2, order_id, arrived_at, order_created_date FROM orders_customers
    UNION ALL SELECT 3, order_id, arrived_at, order_created_date FROM market_orders
    UNION ALL SELECT 4, order_id, arrived_at, order_created_date FROM external_orders)
  WHERE order_created_date IS NOT NULL
),
l AS (SELECT *, date_diff('day', order_created_date, CAST(arrived_at AS DATE)) AS lag_days FROM raw)
SELECT source, strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS deliveries,
       count(*) FILTER (WHERE lag_days > 30) AS late_deliveries, CAST(max(lag_days) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE lag_days > 30) AS DOUBLE) / count(*) AS late_share
FROM l GROUP BY 1, 2
