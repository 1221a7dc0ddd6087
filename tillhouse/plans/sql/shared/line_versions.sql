-- A version opens where the values of an order line differ from those of the delivery before.
WITH picked AS (
    SELECT * FROM pos_sales_extract WHERE order_number IS NOT NULL AND line_item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, line_item, landed_at, extract_file
        ORDER BY quantity NULLS FIRST, order_date NULLS FIRST, delivery_date NULLS FIRST, customer_key NULLS FIRST,
                 store_key NULLS FIRST, product_key NULLS FIRST, currency_code NULLS FIRST) = 1
), compared AS (
    SELECT *, concat_ws('|', coalesce(CAST(order_date AS VARCHAR), '-'), coalesce(CAST(delivery_date AS VARCHAR), '-'),
               coalesce(CAST(customer_key AS VARCHAR), '-'), coalesce(CAST(store_key AS VARCHAR), '-'),
               coalesce(CAST(product_key AS VARCHAR), '-'), coalesce(CAST(quantity AS VARCHAR), 'none'),
               coalesce('"' || currency_code || '"', '-')) AS content
    FROM picked
), opened AS (
    SELECT * FROM compared
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_number, line_item ORDER BY landed_at, extract_file)
)
SELECT order_number, line_item, row_number() OVER w AS version, order_date, delivery_date, customer_key, store_key,
       product_key, quantity, currency_code, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY order_number, line_item ORDER BY landed_at, extract_file)
