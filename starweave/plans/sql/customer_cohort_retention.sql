, act AS (SELECT DISTINCT customer_id, report_period FROM priced),
fst AS (SELECT customer_id, min(report_period) AS cohort FROM act GROUP BY customer_id),
j AS (
  SELECT f.cohort, a.customer_id,
         CAST((CAST(substr(a.report_period, 1, 4) AS INTEGER) * 12 + CAST(substr(a.report_period, 6, 2) AS INTEGER))
            - (CAST(substr(f.cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(f.cohort, 6, 2) AS INTEGER)) AS INTEGER) AS months_after
  FROM act a JOIN fst f ON a.customer_id = f.customer_id
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM fst GROUP BY cohort)
SELECT j.cohort, j.months_after, s.cohort_size, count(*) AS active_customers,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM j JOIN sizes s ON j.cohort = s.cohort
GROUP BY j.cohort, j.months_after, s.cohort_size
