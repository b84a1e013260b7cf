-- Members whose second or later distinct address first arrives in a month.
, seen AS (
  SELECT 'craftsman' AS kind, craftsman_name AS name, craftsman_email AS email, craftsman_address AS address, min(arrived_at) AS since
  FROM staged WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL AND craftsman_address IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'customer', customer_name, customer_email, customer_address, min(arrived_at)
  FROM staged WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL AND customer_address IS NOT NULL GROUP BY ALL
),
moved AS (
  SELECT DISTINCT kind, name, email, strftime(since, '%Y-%m') AS month FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, name, email ORDER BY since, address) AS nth FROM seen) WHERE nth > 1
)
SELECT month, count(*) FILTER (kind = 'craftsman') AS craftsmen_moved, count(*) FILTER (kind = 'customer') AS customers_moved
FROM moved GROUP BY month
