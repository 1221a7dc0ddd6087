-- with: silver_sales
SELECT * FROM silver_sales
