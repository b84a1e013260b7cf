, r AS (
  SELECT product_name, product_description, product_price, product_type, arrived_at,
         lag(struct_pack(v0 := product_type)) OVER (PARTITION BY product_name, product_description, product_price ORDER BY arrived_at, product_type NULLS FIRST) AS prev
  FROM staged WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
),
s AS (SELECT * FROM r WHERE prev IS NULL OR prev.v0 IS DISTINCT FROM product_type)
SELECT product_name, product_description, product_price, CAST(row_number() OVER w AS INTEGER) AS version, product_type,
       arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to, lead(arrived_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY product_name, product_description, product_price ORDER BY arrived_at, product_type NULLS FIRST)
