-- with: fact_all_versions
SELECT * EXCLUDE (sale_product_key, sale_customer_key) FROM fact_all_versions
