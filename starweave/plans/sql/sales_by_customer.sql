SELECT u.customer_id, u.customer_name, u.customer_email, count(*) AS orders,
       CAST(sum(product_price) AS DECIMAL(15,2)) AS revenue,
       CAST(sum(product_price) * 0.1 AS DECIMAL(15,2)) AS platform_fee,
       min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date,
       CAST(count(DISTINCT report_period) AS INTEGER) AS months
FROM priced p JOIN d_customer u ON p.customer_id = u.customer_id
GROUP BY u.customer_id, u.customer_name, u.customer_email
