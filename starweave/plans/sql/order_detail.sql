SELECT f.order_id, f.customer_id, u.customer_name, u.customer_email, f.craftsman_id, c.craftsman_name,
       f.product_id, p.product_name, p.product_type, p.product_price, f.order_created_date,
       f.order_completion_date, f.order_status,
       CAST(date_diff('day', f.order_created_date, f.order_completion_date) AS INTEGER) AS completion_days,
       strftime(f.order_created_date, '%Y-%m') AS report_period
FROM f_order f
JOIN d_customer u ON f.customer_id = u.customer_id
JOIN d_craftsman c ON f.craftsman_id = c.craftsman_id
JOIN d_product p ON f.product_id = p.product_id
