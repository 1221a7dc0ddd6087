-- with: fact_wide
SELECT row_key, order_number, line_item, order_date, quantity, product_price_usd, product_price_local_currency,
       product_business_key AS product_key, product_name, category_name, price_band,
       customer_business_key AS customer_key, customer_name, customer_country,
       store_business_key AS store_key, store_country, exchange_currency, exchange_value
FROM fact_wide
