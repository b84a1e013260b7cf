SELECT c.craftsman_id, c.craftsman_name, c.craftsman_email, count(*) AS orders,
       CAST(sum(product_price) AS DECIMAL(15,2)) AS revenue,
       CAST(sum(product_price) * 0.1 AS DECIMAL(15,2)) AS platform_fee,
       count(DISTINCT p.customer_id) AS customers, count(DISTINCT p.product_id) AS products
FROM priced p JOIN d_craftsman c ON p.craftsman_id = c.craftsman_id
GROUP BY c.craftsman_id, c.craftsman_name, c.craftsman_email
