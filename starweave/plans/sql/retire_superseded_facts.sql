-- Customer-months with facts that no source order's latest delivery reaches, with and without those facts.
, traced AS (
  SELECT r.source, r.source_order_id, r.arrived_at, f.order_id AS fact
  FROM fact_rows r JOIN f_order f
    ON f.craftsman_id = r.cid AND f.product_id = r.pid AND f.customer_id = r.uid AND f.order_created_date = r.order_created_date
),
in_use AS (
  SELECT DISTINCT fact FROM (
    SELECT fact FROM traced QUALIFY row_number() OVER (PARTITION BY source, source_order_id ORDER BY arrived_at DESC, fact) = 1)
)
SELECT p.customer_id, p.report_period, count(*) AS orders_before, count(u.fact) AS orders_after,
       CAST(sum(p.product_price) AS DECIMAL(15, 2)) AS spend_before,
       CAST(coalesce(sum(p.product_price) FILTER (u.fact IS NOT NULL), 0) AS DECIMAL(15, 2)) AS spend_after
FROM priced p LEFT JOIN in_use u ON u.fact = p.order_id
GROUP BY ALL HAVING count(u.fact) < count(*)
