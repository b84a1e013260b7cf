, m AS (
  SELECT customer_id, report_period, CAST(sum(product_price) AS DECIMAL(15,2)) AS spent, count(*) AS n,
         CAST(substr(report_period, 1, 4) AS INTEGER) * 12 + CAST(substr(report_period, 6, 2) AS INTEGER) AS idx
  FROM priced GROUP BY customer_id, report_period
)
SELECT a.customer_id, a.report_period, a.spent AS month_spend,
       CAST(sum(b.spent) AS DECIMAL(15,2)) AS rolling_12m_spend, CAST(sum(b.n) AS BIGINT) AS rolling_12m_orders
FROM m a JOIN m b ON a.customer_id = b.customer_id AND b.idx BETWEEN a.idx - 11 AND a.idx
GROUP BY a.customer_id, a.report_period, a.spent
