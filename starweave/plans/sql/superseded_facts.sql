-- Facts that no source order's latest delivery reaches.
, traced AS (
  SELECT r.source, r.source_order_id, r.arrived_at, f.order_id AS fact
  FROM fact_rows r JOIN f_order f
    ON f.craftsman_id = r.cid AND f.product_id = r.pid AND f.customer_id = r.uid AND f.order_created_date = r.order_created_date
),
latest AS (
  SELECT source, source_order_id, fact AS now_in FROM traced
  QUALIFY row_number() OVER (PARTITION BY source, source_order_id ORDER BY arrived_at DESC, fact) = 1
)
SELECT f.order_id, f.customer_id, f.craftsman_id, f.product_id, f.order_created_date, p.product_price,
       count(DISTINCT (t.source, t.source_order_id)) AS source_orders, min(l.now_in) AS replaced_by
FROM traced t JOIN latest l ON t.source = l.source AND t.source_order_id = l.source_order_id
JOIN f_order f ON f.order_id = t.fact JOIN d_product p ON p.product_id = f.product_id
GROUP BY ALL HAVING NOT bool_or(l.now_in = t.fact)
