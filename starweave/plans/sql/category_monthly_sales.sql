SELECT product_type, report_period, count(*) AS orders,
       CAST(sum(product_price) AS DECIMAL(15,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM priced GROUP BY product_type, report_period
