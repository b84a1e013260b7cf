SELECT p.product_id, p.product_name, p.product_type, p.product_price, count(*) AS orders,
       CAST(count(*) * p.product_price AS DECIMAL(15,2)) AS revenue,
       CAST(count(*) * p.product_price * 0.1 AS DECIMAL(15,2)) AS platform_fee,
       count(DISTINCT f.customer_id) AS customers
FROM f_order f JOIN d_product p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.product_type, p.product_price
