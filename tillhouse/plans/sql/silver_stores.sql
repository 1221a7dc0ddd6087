-- with: silver_stores
SELECT * FROM silver_stores
