, dp AS (
  SELECT p.* FROM priced p JOIN last_changes l ON p.order_id = l.order_id
  WHERE l.last_change > TIMESTAMP '2025-07-01 00:00:00'
),
m AS (
  SELECT customer_id, report_period, sum(product_price) AS spent, count(*) AS n,
         quantile_cont(completion_days, 0.5) AS median_days,
         count(*) FILTER (WHERE order_status <> 'done') AS not_done
  FROM dp GROUP BY customer_id, report_period
),
fav AS (
  SELECT customer_id, report_period, craftsman_id FROM (
    SELECT customer_id, report_period, craftsman_id,
           row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, craftsman_id) AS rn
    FROM dp GROUP BY customer_id, report_period, craftsman_id) WHERE rn = 1
),
cat AS (
  SELECT customer_id, report_period, product_type FROM (
    SELECT customer_id, report_period, product_type,
           row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM dp GROUP BY customer_id, report_period, product_type) WHERE rn = 1
)
SELECT m.customer_id, m.report_period, CAST(m.spent AS DECIMAL(15,2)) AS customer_money_spent,
       CAST(m.spent * 0.1 AS DECIMAL(15,2)) AS platform_money, m.n AS count_order,
       CAST(sign(m.spent) * ((abs(CAST(m.spent * 100 AS HUGEINT)) * 2 + m.n) // (2 * m.n)) / 100.0 AS DECIMAL(10,2)) AS avg_price_order,
       CAST(m.median_days AS DECIMAL(10,1)) AS median_time_order_completed,
       cat.product_type AS top_product_category, fav.craftsman_id AS favourite_craftsman,
       m.not_done AS count_order_not_done
FROM m JOIN fav ON m.customer_id = fav.customer_id AND m.report_period = fav.report_period
JOIN cat ON m.customer_id = cat.customer_id AND m.report_period = cat.report_period
