-- with: silver_subcategories
SELECT * FROM silver_subcategories
