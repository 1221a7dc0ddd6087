SELECT 'pos_sales_extract' AS table_name, count(*) AS row_count FROM pos_sales_extract
UNION ALL SELECT 'crm_customers', count(*) FROM crm_customers
UNION ALL SELECT 'crm_customer_changes', count(*) FROM crm_customer_changes
UNION ALL SELECT 'pos_stores', count(*) FROM pos_stores
UNION ALL SELECT 'erp_products', count(*) FROM erp_products
UNION ALL SELECT 'erp_category_files', count(*) FROM erp_category_files
UNION ALL SELECT 'erp_subcategory_responses', count(*) FROM erp_subcategory_responses
UNION ALL SELECT 'fin_currency_pages', count(*) FROM fin_currency_pages
UNION ALL SELECT 'fin_exchange_rates', count(*) FROM fin_exchange_rates
UNION ALL SELECT 'etl_run_log', count(*) FROM etl_run_log
