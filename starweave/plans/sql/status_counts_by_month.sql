SELECT strftime(order_created_date, '%Y-%m') AS report_period,
       count(*) FILTER (WHERE order_status = 'created') AS created,
       count(*) FILTER (WHERE order_status = 'in progress') AS in_progress,
       count(*) FILTER (WHERE order_status = 'delivery') AS delivery,
       count(*) FILTER (WHERE order_status = 'done') AS done,
       count(*) FILTER (WHERE order_status IS NOT NULL
                        AND order_status NOT IN ('created', 'in progress', 'delivery', 'done')) AS other,
       count(*) FILTER (WHERE order_status IS NULL) AS missing
FROM f_order GROUP BY 1
