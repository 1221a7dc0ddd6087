WITH lines AS (SELECT * FROM pos_sales_extract WHERE order_number IS NOT NULL AND line_item IS NOT NULL),
firsts AS (
    SELECT order_number, line_item,
           first(extract_file ORDER BY landed_at, extract_file) AS first_file,
           first(extract_file ORDER BY landed_at DESC, extract_file) AS last_file,
           count(DISTINCT extract_file) AS files,
           count(DISTINCT (order_date, delivery_date, customer_key, store_key, product_key, quantity, currency_code)) AS versions
    FROM lines GROUP BY 1, 2
)
SELECT order_number, line_item, files, first_file, last_file, versions, versions > 1 AS amended
FROM firsts WHERE files >= 2
