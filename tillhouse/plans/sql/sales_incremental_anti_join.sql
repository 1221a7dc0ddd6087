-- Each row key once: the first line by landing order, then quantity, then the other columns (NULL first).
WITH keyed AS (
    SELECT *, format('{:07d}_{:03d}', order_number, line_item) AS row_key
    FROM pos_sales_extract WHERE order_number IS NOT NULL AND line_item IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY landed_at, extract_file, quantity NULLS FIRST,
        order_number NULLS FIRST, line_item NULLS FIRST, order_date NULLS FIRST, delivery_date NULLS FIRST,
        customer_key NULLS FIRST, store_key NULLS FIRST, product_key NULLS FIRST, currency_code NULLS FIRST) AS rn
    FROM keyed
)
SELECT row_key, order_number, line_item, order_date, delivery_date, customer_key, store_key, product_key,
       quantity, currency_code
FROM ranked WHERE rn = 1
