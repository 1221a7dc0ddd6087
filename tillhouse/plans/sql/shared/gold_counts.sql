-- with: dim_products, dim_customers, dim_exchangerates, dim_stores, fact_all_versions
SELECT 'gold' AS layer, t AS table_name, n AS row_count FROM (
    SELECT 'dim_products' t, (SELECT count(*) FROM dim_products) n
    UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM dim_customers)
    UNION ALL SELECT 'dim_exchangerates', (SELECT count(*) FROM dim_exchangerates)
    UNION ALL SELECT 'dim_stores', (SELECT count(*) FROM dim_stores)
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_all_versions))
