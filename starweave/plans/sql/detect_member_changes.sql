, today AS (
  SELECT * FROM (
    SELECT customer_name, customer_email, customer_address, customer_birthday,
           row_number() OVER (PARTITION BY customer_name, customer_email
                              ORDER BY arrived_at DESC, customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) AS rn
    FROM staged WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
      AND CAST(arrived_at AS DATE) = DATE '2025-03-15') WHERE rn = 1
),
before AS (
  SELECT * FROM (
    SELECT customer_name, customer_email, customer_address, customer_birthday,
           row_number() OVER (PARTITION BY customer_name, customer_email
                              ORDER BY arrived_at DESC, customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) AS rn
    FROM staged WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
      AND CAST(arrived_at AS DATE) < DATE '2025-03-15') WHERE rn = 1
)
SELECT t.customer_name, t.customer_email, t.customer_address, t.customer_birthday,
       CASE WHEN b.customer_name IS NULL THEN 'new'
            WHEN t.customer_address IS NOT DISTINCT FROM b.customer_address
             AND t.customer_birthday IS NOT DISTINCT FROM b.customer_birthday THEN 'unchanged'
            ELSE 'changed' END AS change
FROM today t LEFT JOIN before b ON t.customer_name = b.customer_name AND t.customer_email = b.customer_email
