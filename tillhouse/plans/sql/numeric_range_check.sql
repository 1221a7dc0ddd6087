-- with: bronze_subcategories
WITH money AS (
    SELECT CASE WHEN regexp_full_match(c, '-?[0-9]{1,8}(\.[0-9]+)?') THEN TRY_CAST(c AS DECIMAL(10,2)) END AS cost,
           CASE WHEN regexp_full_match(p, '-?[0-9]{1,8}(\.[0-9]+)?') THEN TRY_CAST(p AS DECIMAL(10,2)) END AS price
    FROM (SELECT trim(replace(replace(unit_cost_usd, '$', ''), ',', ''), ' ') AS c,
                 trim(replace(replace(unit_price_usd, '$', ''), ',', ''), ' ') AS p FROM erp_products)
)
SELECT 'pos_sales_extract' AS table_name, 'quantity_not_positive' AS check_name, count(*) FILTER (WHERE quantity <= 0) AS violations FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract', 'order_number_negative', count(*) FILTER (WHERE order_number < 0) FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract', 'customer_key_negative', count(*) FILTER (WHERE customer_key < 0) FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract', 'store_key_negative', count(*) FILTER (WHERE store_key < 0) FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract', 'product_key_negative', count(*) FILTER (WHERE product_key < 0) FROM pos_sales_extract
UNION ALL SELECT 'pos_stores', 'square_meters_not_positive', count(*) FILTER (WHERE square_meters <= 0) FROM pos_stores
UNION ALL SELECT 'erp_subcategory', 'product_count_not_positive', count(*) FILTER (WHERE product_count <= 0) FROM bronze_subcategories
UNION ALL SELECT 'erp_subcategory', 'avg_unit_price_not_positive', count(*) FILTER (WHERE avg_unit_price <= 0) FROM bronze_subcategories
UNION ALL SELECT 'erp_products', 'unit_cost_negative', count(*) FILTER (WHERE cost < 0) FROM money
UNION ALL SELECT 'erp_products', 'unit_price_negative', count(*) FILTER (WHERE price < 0) FROM money
UNION ALL SELECT 'erp_products', 'cost_above_price', count(*) FILTER (WHERE cost > price) FROM money
