, r AS (
  SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday, arrived_at,
         lag(struct_pack(v0 := craftsman_address, v1 := craftsman_birthday)) OVER (PARTITION BY craftsman_name, craftsman_email ORDER BY arrived_at, craftsman_address NULLS FIRST, craftsman_birthday NULLS FIRST) AS prev
  FROM staged WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
),
s AS (SELECT * FROM r WHERE prev IS NULL OR prev.v0 IS DISTINCT FROM craftsman_address OR prev.v1 IS DISTINCT FROM craftsman_birthday)
SELECT craftsman_name, craftsman_email, CAST(row_number() OVER w AS INTEGER) AS version, craftsman_address, craftsman_birthday,
       arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to, lead(arrived_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY craftsman_name, craftsman_email ORDER BY arrived_at, craftsman_address NULLS FIRST, craftsman_birthday NULLS FIRST)
