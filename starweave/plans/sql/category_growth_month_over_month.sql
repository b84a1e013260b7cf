, c AS (
  SELECT product_type, report_period, CAST(sum(product_price) AS DECIMAL(15,2)) AS revenue,
         CAST(substr(report_period, 1, 4) AS INTEGER) * 12 + CAST(substr(report_period, 6, 2) AS INTEGER) AS idx
  FROM priced GROUP BY product_type, report_period
),
g AS (
  SELECT a.product_type, a.report_period, a.revenue, CAST(coalesce(b.revenue, 0) AS DECIMAL(15,2)) AS prev_revenue
  FROM c a LEFT JOIN c b ON a.product_type IS NOT DISTINCT FROM b.product_type AND b.idx = a.idx - 1
)
SELECT product_type, report_period, revenue, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS growth
FROM g
