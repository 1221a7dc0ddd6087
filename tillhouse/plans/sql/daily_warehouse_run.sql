-- with: bronze_subcategories, bronze_categories, bronze_stores, bronze_sales, bronze_customers, bronze_currencies, silver_counts, gold_counts
SELECT 'bronze' AS layer, t AS table_name, n AS row_count FROM (
    SELECT 'erp_subcategory' t, (SELECT count(*) FROM bronze_subcategories) n
    UNION ALL SELECT 'erp_category', (SELECT count(*) FROM bronze_categories)
    UNION ALL SELECT 'erp_products', (SELECT count(*) FROM erp_products)
    UNION ALL SELECT 'pos_stores', (SELECT count(*) FROM bronze_stores)
    UNION ALL SELECT 'fin_exchange_rates', (SELECT count(*) FROM fin_exchange_rates)
    UNION ALL SELECT 'pos_sales', (SELECT count(*) FROM bronze_sales)
    UNION ALL SELECT 'crm_customers', (SELECT count(*) FROM bronze_customers)
    UNION ALL SELECT 'fin_currency_data', (SELECT count(*) FROM bronze_currencies))
UNION ALL SELECT * FROM silver_counts
UNION ALL SELECT * FROM gold_counts
