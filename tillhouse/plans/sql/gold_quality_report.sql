-- with: fact_all_versions, dim_products, dim_customers, dim_exchangerates, dim_stores
SELECT 'gold' AS layer, t AS table_name, c AS check_name, v AS violations FROM (
    SELECT 'dim_products' t, 'duplicate_surrogate_key' c, (SELECT count(*) FROM (SELECT product_surrogate_key FROM dim_products WHERE product_surrogate_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) v
    UNION ALL SELECT 'dim_products', 'null_surrogate_key', (SELECT count(*) FROM dim_products WHERE product_surrogate_key IS NULL)
    UNION ALL SELECT 'dim_customers', 'duplicate_surrogate_key', (SELECT count(*) FROM (SELECT customer_surrogate_key FROM dim_customers WHERE customer_surrogate_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_customers', 'null_surrogate_key', (SELECT count(*) FROM dim_customers WHERE customer_surrogate_key IS NULL)
    UNION ALL SELECT 'dim_exchangerates', 'duplicate_surrogate_key', (SELECT count(*) FROM (SELECT exchange_surrogate_key FROM dim_exchangerates WHERE exchange_surrogate_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_exchangerates', 'null_surrogate_key', (SELECT count(*) FROM dim_exchangerates WHERE exchange_surrogate_key IS NULL)
    UNION ALL SELECT 'dim_stores', 'duplicate_surrogate_key', (SELECT count(*) FROM (SELECT store_surrogate_key FROM dim_stores WHERE store_surrogate_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_stores', 'null_surrogate_key', (SELECT count(*) FROM dim_stores WHERE store_surrogate_key IS NULL)
    UNION ALL SELECT 'fact_sales', 'null_customer_key', (SELECT count(*) FROM fact_all_versions WHERE customer_key IS NULL)
    UNION ALL SELECT 'fact_sales', 'null_product_key', (SELECT count(*) FROM fact_all_versions WHERE product_key IS NULL)
    UNION ALL SELECT 'fact_sales', 'null_store_key', (SELECT count(*) FROM fact_all_versions WHERE store_key IS NULL)
    UNION ALL SELECT 'fact_sales', 'null_exchange_key', (SELECT count(*) FROM fact_all_versions WHERE exchange_key IS NULL)
    UNION ALL SELECT 'fact_sales', 'duplicate_row_key', (SELECT count(*) FROM (SELECT row_key FROM fact_all_versions WHERE row_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
