SELECT product_type, report_period, count(*) AS completed,
       CAST(quantile_cont(completion_days, 0.5) AS DECIMAL(10,1)) AS median_days,
       CAST(min(completion_days) AS INTEGER) AS min_days, CAST(max(completion_days) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE completion_days < 0) AS negative_days
FROM priced WHERE completion_days IS NOT NULL
GROUP BY product_type, report_period
