, b AS (SELECT DISTINCT customer_id, strftime(order_created_date, '%Y-%m') AS period, product_id FROM f_order),
sup AS (SELECT product_id, count(*) AS support FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets,
         count(DISTINCT x.customer_id) AS customers
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.period = y.period AND x.product_id < y.product_id
  GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.baskets, p.customers, sa.support AS support_a, sb.support AS support_b
FROM pairs p JOIN sup sa ON p.product_a = sa.product_id JOIN sup sb ON p.product_b = sb.product_id
WHERE p.customers >= 2
