-- with: bronze_sales
SELECT order_number, line_item, order_date, delivery_date, customer_key, store_key, product_key, quantity,
       currency_code, row_key, TIMESTAMP '2025-01-31 00:00:00' AS dwh_create_date
FROM bronze_sales
