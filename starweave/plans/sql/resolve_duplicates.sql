-- Rows that claim one fact compete; copies of a delivery have equal source, order id and arrival.
, copies AS (
  SELECT *, row_number() OVER (PARTITION BY cid, pid, uid, order_created_date, source, source_order_id, arrived_at
                               ORDER BY order_completion_date DESC NULLS LAST, order_status ASC NULLS LAST) AS copy
  FROM fact_rows
),
competing AS (
  SELECT *,
         row_number() OVER fact AS place,
         first_value(source) OVER fact AS kept_source,
         first_value(source_order_id) OVER fact AS kept_order_id
  FROM copies
  WINDOW fact AS (PARTITION BY cid, pid, uid, order_created_date
                  ORDER BY arrived_at DESC, order_completion_date DESC NULLS LAST, order_status ASC NULLS LAST,
                           source, source_order_id ASC NULLS LAST, copy)
)
SELECT source, source_order_id AS order_id, arrived_at, cid AS craftsman_id, pid AS product_id, uid AS customer_id,
       order_created_date, order_completion_date, order_status,
       CASE WHEN place = 1 THEN 'kept'
            WHEN copy > 1 THEN 'repeated_row'
            WHEN source = kept_source AND source_order_id IS NOT DISTINCT FROM kept_order_id THEN 'older_delivery'
            ELSE 'other_order' END AS outcome
FROM competing
