, m AS (
  SELECT customer_id, report_period, sum(product_price) AS spent, count(*) AS n FROM priced
  GROUP BY customer_id, report_period
),
fav AS (
  SELECT customer_id, report_period, craftsman_id FROM (
    SELECT customer_id, report_period, craftsman_id,
           row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, craftsman_id) AS rn
    FROM priced GROUP BY customer_id, report_period, craftsman_id) WHERE rn = 1
),
cat AS (
  SELECT customer_id, report_period, product_type FROM (
    SELECT customer_id, report_period, product_type,
           row_number() OVER (PARTITION BY customer_id, report_period ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM priced GROUP BY customer_id, report_period, product_type) WHERE rn = 1
)
SELECT m.customer_id, m.report_period, u.customer_name, CAST(m.spent AS DECIMAL(15,2)) AS customer_money_spent,
       m.n AS count_order, cat.product_type AS top_product_category, fav.craftsman_id AS favourite_craftsman
FROM m JOIN d_customer u ON m.customer_id = u.customer_id
JOIN fav ON m.customer_id = fav.customer_id AND m.report_period = fav.report_period
JOIN cat ON m.customer_id = cat.customer_id AND m.report_period = cat.report_period
ORDER BY m.report_period DESC, m.customer_id LIMIT 5
