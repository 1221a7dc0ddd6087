-- with: silver_customers
SELECT * FROM silver_customers
