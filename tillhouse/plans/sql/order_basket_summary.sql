-- with: silver_sales
SELECT CASE WHEN store_key = 0 THEN 'online' ELSE 'store' END AS channel, year(order_date) AS year,
       count(DISTINCT order_number) AS orders, count(*) AS lines, coalesce(sum(quantity), 0) AS units,
       count(*) / count(DISTINCT order_number) AS lines_per_order,
       coalesce(sum(quantity), 0) / count(DISTINCT order_number) AS units_per_order
FROM silver_sales WHERE order_number IS NOT NULL GROUP BY 1, 2
