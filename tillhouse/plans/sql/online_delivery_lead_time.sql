-- with: silver_sales
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS lines,
       avg(delivery_date - order_date) AS avg_days, max(delivery_date - order_date) AS max_days,
       count(*) FILTER (WHERE delivery_date < order_date) AS early_lines
FROM silver_sales WHERE store_key = 0 AND order_date IS NOT NULL AND delivery_date IS NOT NULL GROUP BY 1
