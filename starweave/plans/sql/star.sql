-- The staged rows and the star after a full load, as plain SQL over the feed tables.
-- Used as the common prefix of the other statements in this folder.
s1 AS (
  SELECT 1 AS source, order_id, order_created_date, order_completion_date, order_status,
         craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
         product_id, product_name, product_description, product_type, product_price,
         customer_id, customer_name, customer_address, customer_birthday, customer_email, arrived_at
  FROM market_wide
),
mp AS (SELECT DISTINCT * FROM masters_products),
s2 AS (
  SELECT 2 AS source, o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
         o.craftsman_id, mp.craftsman_name, mp.craftsman_address, mp.craftsman_birthday, mp.craftsman_email,
         o.product_id, mp.product_name, mp.product_description, mp.product_type, mp.product_price,
         o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email, o.arrived_at
  FROM orders_customers o JOIN mp ON o.craftsman_id = mp.craftsman_id AND o.product_id = mp.product_id
),
mc AS (SELECT DISTINCT * FROM market_craftsmen),
mcu AS (SELECT DISTINCT * FROM market_customers),
s3 AS (
  SELECT 3 AS source, o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
         o.craftsman_id, mc.craftsman_name, mc.craftsman_address, mc.craftsman_birthday, mc.craftsman_email,
         o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
         o.customer_id, mcu.customer_name, mcu.customer_address, mcu.customer_birthday, mcu.customer_email, o.arrived_at
  FROM market_orders o JOIN mc ON o.craftsman_id = mc.craftsman_id JOIN mcu ON o.customer_id = mcu.customer_id
),
ec AS (SELECT DISTINCT * FROM external_customers),
s4 AS (
  SELECT 4 AS source, o.order_id, o.order_created_date, o.order_completion_date, o.order_status,
         o.craftsman_id, o.craftsman_name, o.craftsman_address, o.craftsman_birthday, o.craftsman_email,
         o.product_id, o.product_name, o.product_description, o.product_type, o.product_price,
         o.customer_id, ec.customer_name, ec.customer_address, ec.customer_birthday, ec.customer_email, o.arrived_at
  FROM external_orders o JOIN ec ON o.customer_id = ec.customer_id
),
staged AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3 UNION ALL SELECT * FROM s4),
craftsman_ranked AS (
  SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday,
         min(arrived_at) OVER (PARTITION BY craftsman_name, craftsman_email) AS first_arrived_at,
         row_number() OVER (PARTITION BY craftsman_name, craftsman_email
                            ORDER BY arrived_at DESC, craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST) AS rn
  FROM staged WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
),
d_craftsman AS (
  SELECT row_number() OVER (ORDER BY first_arrived_at, craftsman_name, craftsman_email) AS craftsman_id,
         craftsman_name, craftsman_address, craftsman_birthday, craftsman_email
  FROM craftsman_ranked WHERE rn = 1
),
product_ranked AS (
  SELECT product_name, product_description, product_price, product_type,
         min(arrived_at) OVER (PARTITION BY product_name, product_description, product_price) AS first_arrived_at,
         row_number() OVER (PARTITION BY product_name, product_description, product_price
                            ORDER BY arrived_at DESC, product_type DESC NULLS LAST) AS rn
  FROM staged WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
),
d_product AS (
  SELECT row_number() OVER (ORDER BY first_arrived_at, product_name, product_description, product_price) AS product_id,
         product_name, product_description, product_type, product_price
  FROM product_ranked WHERE rn = 1
),
customer_ranked AS (
  SELECT customer_name, customer_email, customer_address, customer_birthday,
         min(arrived_at) OVER (PARTITION BY customer_name, customer_email) AS first_arrived_at,
         row_number() OVER (PARTITION BY customer_name, customer_email
                            ORDER BY arrived_at DESC, customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) AS rn
  FROM staged WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
),
d_customer AS (
  SELECT row_number() OVER (ORDER BY first_arrived_at, customer_name, customer_email) AS customer_id,
         customer_name, customer_address, customer_birthday, customer_email
  FROM customer_ranked WHERE rn = 1
),
fact_rows AS (
  SELECT c.craftsman_id AS cid, p.product_id AS pid, u.customer_id AS uid, s.order_created_date,
         s.order_completion_date, s.order_status, s.arrived_at, s.source, s.order_id AS source_order_id
  FROM staged s
  JOIN d_craftsman c ON s.craftsman_name = c.craftsman_name AND s.craftsman_email = c.craftsman_email
  JOIN d_product p ON s.product_name = p.product_name AND s.product_description = p.product_description
                  AND s.product_price = p.product_price
  JOIN d_customer u ON s.customer_name = u.customer_name AND s.customer_email = u.customer_email
  WHERE s.order_created_date IS NOT NULL
),
fact_ranked AS (
  SELECT *, min(arrived_at) OVER (PARTITION BY cid, pid, uid, order_created_date) AS first_arrived_at,
         row_number() OVER (PARTITION BY cid, pid, uid, order_created_date
                            ORDER BY arrived_at DESC, order_completion_date DESC NULLS LAST, order_status ASC NULLS LAST) AS rn
  FROM fact_rows
),
f_order AS (
  SELECT row_number() OVER (ORDER BY first_arrived_at, uid, cid, pid, order_created_date) AS order_id,
         pid AS product_id, cid AS craftsman_id, uid AS customer_id, order_created_date,
         order_completion_date, order_status
  FROM fact_ranked WHERE rn = 1
),
priced AS (
  SELECT f.*, p.product_price, p.product_type, strftime(f.order_created_date, '%Y-%m') AS report_period,
         date_diff('day', f.order_created_date, f.order_completion_date) AS completion_days
  FROM f_order f JOIN d_product p ON f.product_id = p.product_id
),
customer_at AS (
  SELECT customer_name, customer_email, arrived_at, customer_address, customer_birthday FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_name, customer_email, arrived_at ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) AS rn
    FROM staged WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL) WHERE rn = 1
),
customer_changes AS (
  SELECT d.customer_id, x.arrived_at AS changed_at FROM (
    SELECT *, lag(struct_pack(v0 := customer_address, v1 := customer_birthday)) OVER (PARTITION BY customer_name, customer_email ORDER BY arrived_at) AS prev FROM customer_at) x
  JOIN d_customer d ON x.customer_name = d.customer_name AND x.customer_email = d.customer_email
  WHERE x.prev IS NULL OR x.prev.v0 IS DISTINCT FROM x.customer_address OR x.prev.v1 IS DISTINCT FROM x.customer_birthday
),
craftsman_at AS (
  SELECT craftsman_name, craftsman_email, arrived_at, craftsman_address, craftsman_birthday FROM (
    SELECT *, row_number() OVER (PARTITION BY craftsman_name, craftsman_email, arrived_at ORDER BY craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST) AS rn
    FROM staged WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL) WHERE rn = 1
),
craftsman_changes AS (
  SELECT d.craftsman_id, x.arrived_at AS changed_at FROM (
    SELECT *, lag(struct_pack(v0 := craftsman_address, v1 := craftsman_birthday)) OVER (PARTITION BY craftsman_name, craftsman_email ORDER BY arrived_at) AS prev FROM craftsman_at) x
  JOIN d_craftsman d ON x.craftsman_name = d.craftsman_name AND x.craftsman_email = d.craftsman_email
  WHERE x.prev IS NULL OR x.prev.v0 IS DISTINCT FROM x.craftsman_address OR x.prev.v1 IS DISTINCT FROM x.craftsman_birthday
),
product_at AS (
  SELECT product_name, product_description, product_price, arrived_at, product_type FROM (
    SELECT *, row_number() OVER (PARTITION BY product_name, product_description, product_price, arrived_at ORDER BY product_type DESC NULLS LAST) AS rn
    FROM staged WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL) WHERE rn = 1
),
product_changes AS (
  SELECT d.product_id, x.arrived_at AS changed_at FROM (
    SELECT *, lag(struct_pack(v0 := product_type)) OVER (PARTITION BY product_name, product_description, product_price ORDER BY arrived_at) AS prev FROM product_at) x
  JOIN d_product d ON x.product_name = d.product_name AND x.product_description = d.product_description AND x.product_price = d.product_price
  WHERE x.prev IS NULL OR x.prev.v0 IS DISTINCT FROM x.product_type
),
fact_at AS (
  SELECT cid, pid, uid, order_created_date, arrived_at, order_completion_date, order_status FROM (
    SELECT *, row_number() OVER (PARTITION BY cid, pid, uid, order_created_date, arrived_at
                                 ORDER BY order_completion_date DESC NULLS LAST, order_status ASC NULLS LAST) AS rn
    FROM fact_rows) WHERE rn = 1
),
fact_changes AS (
  SELECT cid, pid, uid, order_created_date, arrived_at AS changed_at FROM (
    SELECT *, lag(struct_pack(c := order_completion_date, s := order_status))
                OVER (PARTITION BY cid, pid, uid, order_created_date ORDER BY arrived_at) AS prev
    FROM fact_at)
  WHERE prev IS NULL OR prev.c IS DISTINCT FROM order_completion_date OR prev.s IS DISTINCT FROM order_status
),
fact_first AS (
  SELECT cid, pid, uid, order_created_date, min(arrived_at) AS first_arrived_at FROM fact_rows GROUP BY ALL
),
last_changes AS (
  SELECT f.*, greatest(lf.t, lu.t, lc.t, lp.t) AS last_change
  FROM f_order f
  JOIN (SELECT cid, pid, uid, order_created_date, max(changed_at) AS t FROM fact_changes GROUP BY ALL) lf
    ON f.craftsman_id = lf.cid AND f.product_id = lf.pid AND f.customer_id = lf.uid AND f.order_created_date = lf.order_created_date
  JOIN (SELECT customer_id, max(changed_at) AS t FROM customer_changes GROUP BY 1) lu ON f.customer_id = lu.customer_id
  JOIN (SELECT craftsman_id, max(changed_at) AS t FROM craftsman_changes GROUP BY 1) lc ON f.craftsman_id = lc.craftsman_id
  JOIN (SELECT product_id, max(changed_at) AS t FROM product_changes GROUP BY 1) lp ON f.product_id = lp.product_id
)
