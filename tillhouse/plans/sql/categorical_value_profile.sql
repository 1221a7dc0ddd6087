SELECT 'crm_customers' AS table_name, 'gender' AS column_name, gender AS value, count(*) AS rows FROM crm_customers GROUP BY 3
UNION ALL SELECT 'crm_customers', 'is_active', CAST(is_active AS VARCHAR), count(*) FROM crm_customers GROUP BY 3
UNION ALL SELECT 'erp_products', 'color', color, count(*) FROM erp_products GROUP BY 3
UNION ALL SELECT 'erp_products', 'brand', brand, count(*) FROM erp_products GROUP BY 3
UNION ALL SELECT 'pos_sales_extract', 'currency_code', currency_code, count(*) FROM pos_sales_extract GROUP BY 3
UNION ALL SELECT 'pos_sales_extract', 'line_item', CAST(line_item AS VARCHAR), count(*) FROM pos_sales_extract GROUP BY 3
UNION ALL SELECT 'pos_sales_extract', 'store_key', CAST(store_key AS VARCHAR), count(*) FROM pos_sales_extract GROUP BY 3
UNION ALL SELECT 'pos_stores', 'country', country, count(*) FROM pos_stores GROUP BY 3
