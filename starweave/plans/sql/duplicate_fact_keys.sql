SELECT cid AS craftsman_id, pid AS product_id, uid AS customer_id, order_created_date,
       count(DISTINCT (source, source_order_id)) AS source_orders, count(*) AS deliveries,
       CAST(count(DISTINCT source) AS INTEGER) AS sources
FROM fact_rows GROUP BY cid, pid, uid, order_created_date
HAVING count(DISTINCT (source, source_order_id)) > 1
