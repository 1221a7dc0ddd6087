SELECT order_number, line_item, count(*) AS occurrences, count(DISTINCT extract_file) AS files,
       count(DISTINCT (order_number, line_item, order_date, delivery_date, customer_key, store_key, product_key,
                       quantity, currency_code)) = 1 AS identical
FROM pos_sales_extract WHERE order_number IS NOT NULL AND line_item IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
