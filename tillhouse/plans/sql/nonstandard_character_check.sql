WITH v AS (
    SELECT 'crm_customers' AS table_name, 'name' AS column_name, name AS value FROM crm_customers
    UNION ALL SELECT 'crm_customers', 'city', city FROM crm_customers
    UNION ALL SELECT 'crm_customers', 'state', state FROM crm_customers
    UNION ALL SELECT 'pos_stores', 'country', country FROM pos_stores
    UNION ALL SELECT 'pos_stores', 'state', state FROM pos_stores
    UNION ALL SELECT 'erp_products', 'product_name', product_name FROM erp_products
)
SELECT table_name, column_name, value, count(*) AS rows FROM v
WHERE value IS NOT NULL AND regexp_matches(value, '[^A-Za-z0-9 ]') GROUP BY 1, 2, 3
