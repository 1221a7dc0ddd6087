-- with: silver_sales, dim_products, dim_customers, dim_stores, dim_exchangerates
-- One row per sale: the customer version valid on the order date (else the earliest version when the
-- order precedes all of them), the smallest product and rate surrogate keys; with dimension attributes.
WITH numbered AS (
    SELECT *, row_number() OVER () AS sale_id FROM silver_sales
), cand AS (
    SELECT n.sale_id, n.order_date, c.*,
           min(c.customer_startdate) OVER (PARTITION BY n.sale_id) AS first_start
    FROM numbered n JOIN dim_customers c ON n.customer_key = c.customer_key
), classed AS (
    SELECT *, CASE WHEN customer_startdate <= order_date
                        AND (customer_enddate IS NULL OR order_date < customer_enddate) THEN 0
                   WHEN order_date < first_start THEN 1 ELSE 2 END AS cls
    FROM cand
), cust AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY cls,
               CASE WHEN cls = 0 THEN -epoch(customer_startdate) ELSE epoch(customer_startdate) END,
               customer_surrogate_key) AS rn
    FROM classed
), cust1 AS (
    SELECT * FROM cust WHERE rn = 1 AND cls < 2
), prod1 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY product_surrogate_key) AS rn
                   FROM dim_products) WHERE rn = 1
), rate1 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upper(rtrim(exchange_currency)), exchange_date
                                                ORDER BY exchange_surrogate_key) AS rn
                   FROM dim_exchangerates) WHERE rn = 1
)
SELECT n.row_key, n.order_number, n.line_item, c.customer_surrogate_key AS customer_key,
       st.store_surrogate_key AS store_key, p.product_surrogate_key AS product_key,
       e.exchange_surrogate_key AS exchange_key, n.order_date, n.delivery_date, n.quantity,
       p.unit_cost_usd * n.quantity AS product_cost_usd, p.unit_price_usd * n.quantity AS product_price_usd,
       p.gross_margin * n.quantity AS product_gross_margin_usd, e.currency_name AS country_currency,
       CAST(round(p.unit_cost_usd * n.quantity * e.exchange_value, 2) AS DECIMAL(10,2)) AS product_cost_local_currency,
       CAST(round(p.unit_price_usd * n.quantity * e.exchange_value, 2) AS DECIMAL(10,2)) AS product_price_local_currency,
       p.product_key AS product_business_key, p.product_name, p.category_name, p.price_band, p.is_seasonal,
       c.customer_key AS customer_business_key, c.customer_name, c.customer_country, c.customer_continent,
       st.store_key AS store_business_key, st.store_country, st.square_meters AS store_square_meters,
       e.exchange_currency, e.exchange_value
FROM numbered n
LEFT JOIN cust1 c ON n.sale_id = c.sale_id
LEFT JOIN prod1 p ON n.product_key = p.product_key
LEFT JOIN dim_stores st ON n.store_key = st.store_key
LEFT JOIN rate1 e ON upper(rtrim(n.currency_code)) = upper(rtrim(e.exchange_currency)) AND n.order_date = e.exchange_date
