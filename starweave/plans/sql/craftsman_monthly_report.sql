, m AS (
  SELECT craftsman_id, report_period, sum(product_price) AS revenue, count(*) AS n,
         quantile_cont(completion_days, 0.5) AS median_days,
         count(*) FILTER (WHERE order_status = 'done') AS done_n,
         count(*) FILTER (WHERE order_status <> 'done') AS not_done_n,
         count(DISTINCT customer_id) AS customers
  FROM priced GROUP BY craftsman_id, report_period
),
cat AS (
  SELECT craftsman_id, report_period, product_type FROM (
    SELECT craftsman_id, report_period, product_type,
           row_number() OVER (PARTITION BY craftsman_id, report_period ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM priced GROUP BY craftsman_id, report_period, product_type) WHERE rn = 1
)
SELECT m.craftsman_id, m.report_period, c.craftsman_name,
       CAST(m.revenue AS DECIMAL(15,2)) AS revenue,
       CAST(m.revenue * 0.1 AS DECIMAL(15,2)) AS platform_fee,
       m.n AS count_order,
       CAST(sign(m.revenue) * ((abs(CAST(m.revenue * 100 AS HUGEINT)) * 2 + m.n) // (2 * m.n)) / 100.0 AS DECIMAL(10,2)) AS avg_price_order,
       CAST(m.median_days AS DECIMAL(10,1)) AS median_completion_days,
       cat.product_type AS top_product_category,
       m.done_n AS count_order_done, m.not_done_n AS count_order_not_done, m.customers
FROM m JOIN d_craftsman c ON m.craftsman_id = c.craftsman_id
JOIN cat ON m.craftsman_id = cat.craftsman_id AND m.report_period = cat.report_period
