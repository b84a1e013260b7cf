SELECT source, order_id, arrived_at, 'completion_before_creation' AS check_name FROM staged
WHERE order_completion_date < order_created_date
UNION ALL
SELECT source, order_id, arrived_at, 'completion_without_done' FROM staged
WHERE order_completion_date IS NOT NULL AND (order_status IS NULL OR order_status <> 'done')
UNION ALL
SELECT source, order_id, arrived_at, 'unknown_status' FROM staged
WHERE order_status NOT IN ('created', 'in progress', 'delivery', 'done')
UNION ALL
SELECT source, order_id, arrived_at, 'bad_birthday' FROM staged
WHERE customer_birthday < DATE '1901-01-01' OR customer_birthday > order_created_date
   OR craftsman_birthday < DATE '1901-01-01' OR craftsman_birthday > order_created_date
UNION ALL
SELECT source, order_id, arrived_at, 'bad_email' FROM staged
WHERE length(customer_email) - length(replace(customer_email, '@', '')) <> 1
   OR length(craftsman_email) - length(replace(craftsman_email, '@', '')) <> 1
UNION ALL
SELECT source, order_id, arrived_at, 'bad_price' FROM staged WHERE product_price <= 0
