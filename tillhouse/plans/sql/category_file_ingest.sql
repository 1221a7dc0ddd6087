-- with: bronze_categories
SELECT * FROM bronze_categories
