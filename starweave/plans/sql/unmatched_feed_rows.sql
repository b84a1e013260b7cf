, mpk AS (SELECT DISTINCT craftsman_id, product_id FROM masters_products),
mck AS (SELECT DISTINCT craftsman_id FROM market_craftsmen),
mcuk AS (SELECT DISTINCT customer_id FROM market_customers),
eck AS (SELECT DISTINCT customer_id FROM external_customers)
SELECT 2 AS source, o.order_id, o.arrived_at, 'craftsman_product' AS missing
FROM orders_customers o LEFT JOIN mpk ON o.craftsman_id = mpk.craftsman_id AND o.product_id = mpk.product_id
WHERE mpk.craftsman_id IS NULL
UNION ALL
SELECT 3, o.order_id, o.arrived_at, CASE WHEN mck.craftsman_id IS NULL THEN 'craftsman' ELSE 'customer' END
FROM market_orders o LEFT JOIN mck ON o.craftsman_id = mck.craftsman_id LEFT JOIN mcuk ON o.customer_id = mcuk.customer_id
WHERE mck.craftsman_id IS NULL OR mcuk.customer_id IS NULL
UNION ALL
SELECT 4, o.order_id, o.arrived_at, 'customer'
FROM external_orders o LEFT JOIN eck ON o.customer_id = eck.customer_id
WHERE eck.customer_id IS NULL
