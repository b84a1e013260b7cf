, m AS (
  SELECT craftsman_id, report_period, CAST(sum(product_price) AS DECIMAL(15,2)) AS revenue
  FROM priced GROUP BY craftsman_id, report_period
),
r AS (
  SELECT report_period, craftsman_id, revenue,
         row_number() OVER (PARTITION BY report_period ORDER BY revenue DESC, craftsman_id) AS rank,
         sum(revenue) OVER (PARTITION BY report_period) AS total
  FROM m
)
SELECT report_period, CAST(rank AS INTEGER) AS rank, craftsman_id, revenue,
       CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM r WHERE rank <= 3
