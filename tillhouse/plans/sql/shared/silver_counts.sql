-- with: silver_customers, silver_sales, silver_stores, silver_rates, silver_currencies, silver_products, silver_subcategories, silver_categories, q_customers, q_products
SELECT 'silver' AS layer, t AS table_name, n AS row_count FROM (
    SELECT 'crm_customers' t, (SELECT count(*) FROM silver_customers) n
    UNION ALL SELECT 'pos_sales', (SELECT count(*) FROM silver_sales)
    UNION ALL SELECT 'pos_stores', (SELECT count(*) FROM silver_stores)
    UNION ALL SELECT 'fin_exchange_rates', (SELECT count(*) FROM silver_rates)
    UNION ALL SELECT 'fin_currency_data', (SELECT count(*) FROM silver_currencies)
    UNION ALL SELECT 'erp_products', (SELECT count(*) FROM silver_products)
    UNION ALL SELECT 'erp_subcategory', (SELECT count(*) FROM silver_subcategories)
    UNION ALL SELECT 'erp_category', (SELECT count(*) FROM silver_categories))
UNION ALL SELECT 'quarantine', 'customers', (SELECT count(*) FROM q_customers)
UNION ALL SELECT 'quarantine', 'products', (SELECT count(*) FROM q_products)
