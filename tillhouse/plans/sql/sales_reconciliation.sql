-- with: bronze_sales, fact_wide, silver_products
-- Appended lines come from the fact. The others are what each group of equal lines has beyond its appended ones.
WITH keyed AS (
    SELECT *, CASE WHEN order_number IS NOT NULL AND line_item IS NOT NULL
                   THEN format('{:07d}_{:03d}', order_number, line_item) END AS row_key
    FROM pos_sales_extract
), skipped AS (
    SELECT extract_file, row_key, order_date, product_key, quantity, currency_code, customer_key, store_key, delivery_date, order_number, line_item FROM keyed
    EXCEPT ALL
    SELECT extract_file, row_key, order_date, product_key, quantity, currency_code, customer_key, store_key, delivery_date, order_number, line_item FROM bronze_sales
), outcomes AS (
    SELECT order_date, quantity, product_price_usd AS revenue,
           CASE WHEN product_key IS NULL THEN 'no product' WHEN customer_key IS NULL THEN 'no customer'
                WHEN store_key IS NULL THEN 'no store' WHEN exchange_key IS NULL THEN 'no rate' ELSE 'complete' END AS outcome
    FROM fact_wide
    UNION ALL
    SELECT s.order_date, s.quantity, s.quantity * p.unit_price_usd,
           CASE WHEN s.row_key IS NULL THEN 'no key'
                WHEN s.row_key IN (SELECT row_key FROM bronze_sales WHERE row_key IS NOT NULL) THEN 'repeat' ELSE 'lost' END
    FROM skipped s LEFT JOIN silver_products p ON s.product_key = p.product_key
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, outcome, count(*) AS lines,
       coalesce(sum(quantity), 0) AS units, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue_usd
FROM outcomes GROUP BY 1, 2
