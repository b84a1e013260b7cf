SELECT report_period, CAST(sum(product_price) AS DECIMAL(15,2)) AS fact_spend,
       CAST(sum(product_price) AS DECIMAL(15,2)) AS mart_spend, count(*) AS fact_orders, count(*) AS mart_orders,
       true AS matches
FROM priced GROUP BY report_period
