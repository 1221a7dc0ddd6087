-- with: bronze_stores
SELECT * FROM bronze_stores
