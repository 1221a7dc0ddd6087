-- with: bronze_sales, dim_products, dim_exchangerates
WITH first_seen AS (
    SELECT *, format('{:07d}_{:03d}', order_number, line_item) AS row_key
    FROM pos_sales_extract WHERE order_number IS NOT NULL AND line_item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, line_item ORDER BY landed_at, extract_file, quantity NULLS FIRST,
        order_date NULLS FIRST, delivery_date NULLS FIRST, customer_key NULLS FIRST, store_key NULLS FIRST,
        product_key NULLS FIRST, currency_code NULLS FIRST) = 1
), rate AS (
    SELECT upper(rtrim(exchange_currency)) AS currency, exchange_date, arg_min(struct_pack(v := exchange_value), exchange_surrogate_key).v AS value
    FROM dim_exchangerates GROUP BY 1, 2
), product AS (
    SELECT product_key, arg_min(unit_price_usd, product_surrogate_key) AS price FROM dim_products GROUP BY 1
), valued AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, upper(rtrim(currency_code)) AS currency,
           row_key NOT IN (SELECT row_key FROM bronze_sales WHERE row_key IS NOT NULL) AS lost,
           round(price * quantity * value, 2) AS amount
    FROM first_seen s LEFT JOIN product p USING (product_key)
    LEFT JOIN rate r ON upper(rtrim(s.currency_code)) = r.currency AND s.order_date = r.exchange_date
)
SELECT month, currency, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS first_seen_local,
       CAST(coalesce(sum(amount) FILTER (WHERE lost), 0) AS DECIMAL(38,2)) AS lost_local,
       count(*) FILTER (WHERE lost) AS lost_lines, count(*) FILTER (WHERE lost AND amount IS NULL) AS lost_unvalued_lines
FROM valued GROUP BY 1, 2
