-- with: silver_products
SELECT * FROM silver_products
