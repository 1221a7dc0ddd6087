-- with: bronze_customers
SELECT * FROM bronze_customers
