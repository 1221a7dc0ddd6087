-- with: silver_products, silver_subcategories, silver_categories, silver_stores, silver_customers
WITH keys AS (
    SELECT 'silver_products' AS table_name, CAST(product_key AS BIGINT) AS k FROM silver_products
    UNION ALL SELECT 'silver_subcategories', subcategory_key FROM silver_subcategories
    UNION ALL SELECT 'silver_categories', category_key FROM silver_categories
    UNION ALL SELECT 'silver_stores', store_key FROM silver_stores
    UNION ALL SELECT 'silver_customers', customer_key FROM silver_customers WHERE is_active = 1
)
SELECT table_name, k AS key_value, count(*) AS occurrences FROM keys GROUP BY 1, 2
HAVING k IS NULL OR count(*) > 1
