-- with: bronze_customers, bronze_categories, bronze_subcategories
WITH money AS (
    SELECT product_key, 'UnitCostUSD' AS field_name, unit_cost_usd AS t FROM erp_products
    UNION ALL SELECT product_key, 'UnitPriceUSD', unit_price_usd FROM erp_products
), money_parsed AS (
    SELECT *, trim(replace(replace(t, '$', ''), ',', ''), ' ') AS c FROM money
), findings AS (
    SELECT 'Customers' AS entity, customer_key AS business_key, 'Birthday' AS field_name,
           strftime(birthday, '%Y-%m-%d') AS field_value,
           CASE WHEN birthday IS NULL THEN 'Birthday missing' WHEN birthday < DATE '1920-01-01' THEN 'Birthday before 1920'
                ELSE 'Birthday in future' END AS error_reason
    FROM bronze_customers WHERE birthday IS NULL OR birthday < DATE '1920-01-01' OR birthday > DATE '2025-01-31'
    UNION ALL
    SELECT 'Products', product_key, field_name, t,
           CASE WHEN t LIKE '%(%' THEN 'Negative Price has been identified'
                WHEN t IS NULL THEN 'NULL value for the Price has been identified' ELSE 'Unknown Error' END
    FROM money_parsed WHERE t IS NULL OR NOT regexp_full_match(c, '-?[0-9]{1,8}(\.[0-9]+)?')
    UNION ALL
    SELECT 'Products', product_key, field_name, t, 'Negative amount'
    FROM money_parsed WHERE regexp_full_match(c, '-?[0-9]{1,8}(\.[0-9]+)?') AND TRY_CAST(c AS DECIMAL(10,2)) < 0
    UNION ALL
    SELECT 'Categories', category_key, 'CategoryName', category_name, 'Missing value' FROM bronze_categories WHERE category_name IS NULL
    UNION ALL
    SELECT 'Categories', category_key, 'CategoryType', category_type, 'Missing value' FROM bronze_categories WHERE category_type IS NULL
    UNION ALL
    SELECT 'Categories', category_key, 'CategoryManager', category_manager, 'Invalid manager' FROM bronze_categories
    WHERE category_manager IS NULL OR regexp_matches(category_manager, '[0-9]')
    UNION ALL
    SELECT 'Subcategories', subcategory_key, 'CreatedDate', strftime(created_date, '%Y-%m-%d'), 'Missing dates'
    FROM bronze_subcategories WHERE created_date IS NULL AND updated_date IS NULL
)
SELECT DISTINCT * FROM findings
