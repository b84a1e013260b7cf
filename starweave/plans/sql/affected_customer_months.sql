, loaded AS (
  SELECT f.* FROM f_order f JOIN fact_first x
    ON f.craftsman_id = x.cid AND f.product_id = x.pid AND f.customer_id = x.uid AND f.order_created_date = x.order_created_date
  WHERE CAST(x.first_arrived_at AS DATE) <= DATE '2025-03-15'
),
c AS (
  SELECT uid AS customer_id, strftime(order_created_date, '%Y-%m') AS report_period, 1 AS cause
  FROM fact_changes WHERE CAST(changed_at AS DATE) = DATE '2025-03-15'
  UNION ALL
  SELECT customer_id, strftime(order_created_date, '%Y-%m'), 2 FROM loaded
  WHERE customer_id IN (SELECT customer_id FROM customer_changes WHERE CAST(changed_at AS DATE) = DATE '2025-03-15')
  UNION ALL
  SELECT customer_id, strftime(order_created_date, '%Y-%m'), 3 FROM loaded
  WHERE craftsman_id IN (SELECT craftsman_id FROM craftsman_changes WHERE CAST(changed_at AS DATE) = DATE '2025-03-15')
  UNION ALL
  SELECT customer_id, strftime(order_created_date, '%Y-%m'), 4 FROM loaded
  WHERE product_id IN (SELECT product_id FROM product_changes WHERE CAST(changed_at AS DATE) = DATE '2025-03-15')
)
SELECT customer_id, report_period, (['fact', 'customer', 'craftsman', 'product'])[min(cause)] AS cause
FROM c GROUP BY customer_id, report_period
