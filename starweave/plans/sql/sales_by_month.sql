SELECT report_period AS report_period, count(*) AS orders,
       CAST(sum(product_price) AS DECIMAL(15,2)) AS revenue,
       CAST(sum(product_price) * 0.1 AS DECIMAL(15,2)) AS platform_fee,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE order_status = 'done') AS done_orders
FROM priced GROUP BY 1
