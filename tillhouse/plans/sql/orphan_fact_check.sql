-- with: fact_all_versions
SELECT 'product' AS dimension, count(*) FILTER (WHERE product_key IS NULL) AS orphan_rows,
       count(DISTINCT row_key) FILTER (WHERE product_key IS NULL) AS orphan_sales FROM fact_all_versions
UNION ALL SELECT 'customer', count(*) FILTER (WHERE customer_key IS NULL),
       count(DISTINCT row_key) FILTER (WHERE customer_key IS NULL) FROM fact_all_versions
UNION ALL SELECT 'store', count(*) FILTER (WHERE store_key IS NULL),
       count(DISTINCT row_key) FILTER (WHERE store_key IS NULL) FROM fact_all_versions
UNION ALL SELECT 'exchange', count(*) FILTER (WHERE exchange_key IS NULL),
       count(DISTINCT row_key) FILTER (WHERE exchange_key IS NULL) FROM fact_all_versions
