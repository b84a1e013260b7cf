, d AS (SELECT p.* FROM priced p JOIN d_customer u ON p.customer_id = u.customer_id),
m AS (
  SELECT customer_id, min(report_period) AS first_period, max(report_period) AS last_period,
         CAST(count(DISTINCT report_period) AS INTEGER) AS active_months, count(*) AS orders,
         sum(product_price) AS revenue,
         CAST(count(*) FILTER (WHERE order_status = 'done') AS DOUBLE) / count(*) AS done_share
  FROM d GROUP BY customer_id
),
cat AS (
  SELECT customer_id, product_type FROM (
    SELECT customer_id, product_type,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM d GROUP BY customer_id, product_type) WHERE rn = 1
)
SELECT m.customer_id, first_period, last_period, active_months, orders,
       CAST(revenue AS DECIMAL(15,2)) AS revenue,
       CAST(sign(revenue) * ((abs(CAST(revenue * 100 AS HUGEINT)) * 2 + orders) // (2 * orders)) / 100.0 AS DECIMAL(10,2)) AS avg_order_value,
       done_share, cat.product_type AS favourite_category
FROM m JOIN cat ON m.customer_id = cat.customer_id
