, sm AS (
  SELECT s.source, s.customer_id AS source_customer_id, u.customer_id
  FROM staged s JOIN d_customer u ON s.customer_name = u.customer_name AND s.customer_email = u.customer_email
),
agg AS (
  SELECT customer_id, CAST(count(DISTINCT source) AS INTEGER) AS sources,
         count(DISTINCT (source, source_customer_id)) AS source_ids
  FROM sm GROUP BY customer_id HAVING count(DISTINCT source) >= 2
),
o AS (SELECT customer_id, count(*) AS orders FROM f_order GROUP BY 1)
SELECT a.customer_id, u.customer_name, u.customer_email, a.sources, a.source_ids, coalesce(o.orders, 0) AS orders
FROM agg a JOIN d_customer u ON a.customer_id = u.customer_id LEFT JOIN o ON a.customer_id = o.customer_id
