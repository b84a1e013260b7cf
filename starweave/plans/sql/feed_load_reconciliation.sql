, src AS (SELECT * FROM (VALUES (1), (2), (3), (4)) t(source)),
dl AS (
  SELECT 1 AS source, (SELECT count(*) FROM market_wide) AS delivery_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM market_wide)) AS distinct_rows
  UNION ALL SELECT 2, (SELECT count(*) FROM orders_customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_customers))
  UNION ALL SELECT 3, (SELECT count(*) FROM market_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM market_orders))
  UNION ALL SELECT 4, (SELECT count(*) FROM external_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM external_orders))
),
st AS (
  SELECT source, count(*) AS staged,
         count(*) FILTER (WHERE craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL
           OR product_description IS NULL OR product_price IS NULL OR customer_name IS NULL
           OR customer_email IS NULL OR order_created_date IS NULL) AS rejected
  FROM staged GROUP BY source
),
fc AS (SELECT source, count(DISTINCT (cid, pid, uid, order_created_date)) AS facts FROM fact_rows GROUP BY source)
SELECT src.source, coalesce(dl.delivery_rows, 0) AS delivery_rows, coalesce(dl.distinct_rows, 0) AS distinct_rows,
       coalesce(dl.delivery_rows, 0) - coalesce(st.staged, 0) AS unmatched,
       coalesce(st.staged, 0) AS staged, coalesce(st.rejected, 0) AS rejected,
       coalesce(st.staged, 0) - coalesce(st.rejected, 0) AS accepted, coalesce(fc.facts, 0) AS facts
FROM src LEFT JOIN dl ON src.source = dl.source LEFT JOIN st ON src.source = st.source LEFT JOIN fc ON src.source = fc.source
