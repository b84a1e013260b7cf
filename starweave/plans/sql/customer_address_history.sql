, r AS (
  SELECT customer_name, customer_email, customer_address, customer_birthday, arrived_at,
         lag(struct_pack(v0 := customer_address, v1 := customer_birthday)) OVER (PARTITION BY customer_name, customer_email ORDER BY arrived_at, customer_address NULLS FIRST, customer_birthday NULLS FIRST) AS prev
  FROM staged WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
),
s AS (SELECT * FROM r WHERE prev IS NULL OR prev.v0 IS DISTINCT FROM customer_address OR prev.v1 IS DISTINCT FROM customer_birthday)
SELECT customer_name, customer_email, CAST(row_number() OVER w AS INTEGER) AS version, customer_address, customer_birthday,
       arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to, lead(arrived_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY customer_name, customer_email ORDER BY arrived_at, customer_address NULLS FIRST, customer_birthday NULLS FIRST)
