-- with: silver_categories
SELECT * FROM silver_categories
