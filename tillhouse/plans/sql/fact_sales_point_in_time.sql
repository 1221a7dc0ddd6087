-- with: fact_wide
SELECT row_key, order_number, line_item, customer_key, store_key, product_key, exchange_key, order_date,
       delivery_date, quantity, product_cost_usd, product_price_usd, product_gross_margin_usd, country_currency,
       product_cost_local_currency, product_price_local_currency
FROM fact_wide
