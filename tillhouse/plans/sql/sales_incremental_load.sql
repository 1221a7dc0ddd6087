-- with: bronze_sales
SELECT order_number, line_item, order_date, delivery_date, customer_key, store_key, product_key, quantity,
       currency_code, row_key
FROM bronze_sales
