SELECT source, order_id, arrived_at,
       CASE WHEN craftsman_name IS NULL OR craftsman_email IS NULL THEN 'missing_craftsman_key'
            WHEN product_name IS NULL OR product_description IS NULL OR product_price IS NULL THEN 'missing_product_key'
            WHEN customer_name IS NULL OR customer_email IS NULL THEN 'missing_customer_key'
            ELSE 'missing_created_date' END AS reason
FROM staged
WHERE craftsman_name IS NULL OR craftsman_email IS NULL OR product_name IS NULL OR product_description IS NULL
   OR product_price IS NULL OR customer_name IS NULL OR customer_email IS NULL OR order_created_date IS NULL
