-- with: bronze_subcategories
SELECT * FROM bronze_subcategories
