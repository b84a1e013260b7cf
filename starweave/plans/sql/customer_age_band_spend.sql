, a AS (
  SELECT p.*, year(p.order_created_date) - year(u.customer_birthday)
           - CASE WHEN month(p.order_created_date) < month(u.customer_birthday)
                    OR (month(p.order_created_date) = month(u.customer_birthday)
                        AND day(p.order_created_date) < day(u.customer_birthday)) THEN 1 ELSE 0 END AS age
  FROM priced p JOIN d_customer u ON p.customer_id = u.customer_id
)
SELECT CAST(year(order_created_date) AS INTEGER) AS order_year,
       CASE WHEN age IS NULL OR age < 0 OR age > 110 THEN 'unknown'
            WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(*) AS orders, CAST(sum(product_price) AS DECIMAL(15,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM a GROUP BY 1, 2
