-- Orders and revenue of each month known by the end of each month in which some arrived.
, known AS (
  SELECT p.report_period, strftime(f.first_arrived_at, '%Y-%m') AS known_by, p.product_price
  FROM priced p JOIN fact_first f
    ON f.cid = p.craftsman_id AND f.pid = p.product_id AND f.uid = p.customer_id AND f.order_created_date = p.order_created_date
),
totals AS (SELECT report_period, sum(product_price) AS total FROM known GROUP BY 1)
SELECT m.report_period, m.known_by, count(*) AS orders, CAST(sum(k.product_price) AS DECIMAL(15, 2)) AS revenue,
       CASE WHEN any_value(t.total) <> 0 THEN CAST(sum(k.product_price) AS DOUBLE) / CAST(any_value(t.total) AS DOUBLE) END AS revenue_share
FROM (SELECT DISTINCT report_period, known_by FROM known) m
JOIN known k ON k.report_period = m.report_period AND k.known_by <= m.known_by
JOIN totals t ON t.report_period = m.report_period
GROUP BY 1, 2
