-- with: fact_all_versions, q_customers, q_products
WITH found AS (
    SELECT DISTINCT row_key, 'product' AS dimension, sale_product_key AS business_key FROM fact_all_versions WHERE product_key IS NULL
    UNION
    SELECT DISTINCT row_key, 'customer', sale_customer_key FROM fact_all_versions WHERE customer_key IS NULL
)
SELECT row_key, dimension, business_key,
       coalesce(CASE WHEN dimension = 'product' THEN business_key IN (SELECT business_key FROM q_products)
                     ELSE business_key IN (SELECT business_key FROM q_customers) END, false) AS quarantined
FROM found
