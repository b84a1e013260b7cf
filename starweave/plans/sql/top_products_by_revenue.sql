, sp AS (
  SELECT p.product_id, p.product_name, count(*) AS orders,
         CAST(count(*) * p.product_price AS DECIMAL(15,2)) AS revenue
  FROM f_order f JOIN d_product p ON f.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.product_price
)
SELECT CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue, orders FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, * FROM sp) WHERE rank <= 10
