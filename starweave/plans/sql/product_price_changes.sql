, pr AS (
  SELECT product_name, product_description, product_price, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
  FROM staged WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
  GROUP BY 1, 2, 3
),
g AS (SELECT product_name, product_description FROM d_product GROUP BY 1, 2 HAVING count(*) >= 2),
o AS (SELECT product_id, count(*) AS orders FROM f_order GROUP BY 1)
SELECT p.product_id, p.product_name, p.product_description, p.product_price,
       CAST(row_number() OVER (PARTITION BY p.product_name, p.product_description ORDER BY p.product_price) AS INTEGER) AS price_rank,
       pr.first_seen, pr.last_seen, coalesce(o.orders, 0) AS orders
FROM d_product p
JOIN g ON p.product_name = g.product_name AND p.product_description = g.product_description
JOIN pr ON p.product_name = pr.product_name AND p.product_description = pr.product_description AND p.product_price = pr.product_price
LEFT JOIN o ON p.product_id = o.product_id
