, last_day AS (SELECT max(CAST(arrived_at AS DATE)) AS d FROM staged)
SELECT 'd_craftsman' AS "table", (SELECT count(*) FROM d_craftsman) AS row_count, (SELECT d FROM last_day) AS last_loaded_day
UNION ALL SELECT 'd_product', (SELECT count(*) FROM d_product), (SELECT d FROM last_day)
UNION ALL SELECT 'd_customer', (SELECT count(*) FROM d_customer), (SELECT d FROM last_day)
UNION ALL SELECT 'f_order', (SELECT count(*) FROM f_order), (SELECT d FROM last_day)
