-- with: silver_sales, dim_products, dim_customers, dim_stores, dim_exchangerates
-- Every matching product, customer version and rate row joined to each sale.
SELECT s.row_key, s.order_number, s.line_item, c.customer_surrogate_key AS customer_key,
       st.store_surrogate_key AS store_key, p.product_surrogate_key AS product_key,
       e.exchange_surrogate_key AS exchange_key, s.order_date, s.delivery_date, s.quantity,
       p.unit_cost_usd * s.quantity AS product_cost_usd, p.unit_price_usd * s.quantity AS product_price_usd,
       p.gross_margin * s.quantity AS product_gross_margin_usd, e.currency_name AS country_currency,
       CAST(round(p.unit_cost_usd * s.quantity * e.exchange_value, 2) AS DECIMAL(10,2)) AS product_cost_local_currency,
       CAST(round(p.unit_price_usd * s.quantity * e.exchange_value, 2) AS DECIMAL(10,2)) AS product_price_local_currency,
       s.product_key AS sale_product_key, s.customer_key AS sale_customer_key
FROM silver_sales s
LEFT JOIN dim_products p ON s.product_key = p.product_key
LEFT JOIN dim_customers c ON s.customer_key = c.customer_key
LEFT JOIN dim_stores st ON s.store_key = st.store_key
LEFT JOIN dim_exchangerates e ON upper(rtrim(s.currency_code)) = upper(rtrim(e.exchange_currency))
                              AND s.order_date = e.exchange_date
