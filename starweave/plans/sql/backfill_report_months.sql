, metrics AS (
  SELECT customer_id, report_period,
         sum(product_price) AS spent, count(*) AS n,
         quantile_cont(completion_days, 0.5) AS median_days,
         count(*) FILTER (WHERE order_status = 'created') AS c_created,
         count(*) FILTER (WHERE order_status = 'in progress') AS c_in_progress,
         count(*) FILTER (WHERE order_status = 'delivery') AS c_delivery,
         count(*) FILTER (WHERE order_status = 'done') AS c_done,
         count(*) FILTER (WHERE order_status <> 'done') AS c_not_done
  FROM priced GROUP BY customer_id, report_period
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
),
rep AS (
SELECT m.customer_id, u.customer_name, u.customer_address, u.customer_birthday, u.customer_email,
       CAST(m.spent AS DECIMAL(15,2)) AS customer_money_spent,
       CAST(m.spent * 0.1 AS DECIMAL(15,2)) AS platform_money,
       m.n AS count_order,
       CAST(sign(m.spent) * ((abs(CAST(m.spent * 100 AS HUGEINT)) * 2 + m.n) // (2 * m.n)) / 100.0 AS DECIMAL(10,2)) AS avg_price_order,
       CAST(m.median_days AS DECIMAL(10,1)) AS median_time_order_completed,
       cat.product_type AS top_product_category,
       fav.craftsman_id AS favourite_craftsman,
       m.c_created AS count_order_created, m.c_in_progress AS count_order_in_progress,
       m.c_delivery AS count_order_delivery, m.c_done AS count_order_done,
       m.c_not_done AS count_order_not_done, m.report_period
FROM metrics m
JOIN d_customer u ON m.customer_id = u.customer_id
JOIN fav ON m.customer_id = fav.customer_id AND m.report_period = fav.report_period
JOIN cat ON m.customer_id = cat.customer_id AND m.report_period = cat.report_period
)
SELECT customer_id, report_period, customer_money_spent, platform_money, count_order, avg_price_order,
       median_time_order_completed, top_product_category, favourite_craftsman, count_order_done, count_order_not_done
FROM rep WHERE report_period BETWEEN '2023-01' AND '2023-03'
