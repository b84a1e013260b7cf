, fst AS (SELECT customer_id, min(report_period) AS first_period FROM priced GROUP BY customer_id)
SELECT p.report_period, count(DISTINCT p.customer_id) AS active_customers,
       count(DISTINCT p.customer_id) FILTER (WHERE p.report_period = f.first_period) AS new_customers,
       count(DISTINCT p.customer_id) - count(DISTINCT p.customer_id) FILTER (WHERE p.report_period = f.first_period) AS returning_customers,
       CAST(coalesce(sum(p.product_price) FILTER (WHERE p.report_period = f.first_period), 0) AS DECIMAL(15,2)) AS new_revenue
FROM priced p JOIN fst f ON p.customer_id = f.customer_id
GROUP BY p.report_period
