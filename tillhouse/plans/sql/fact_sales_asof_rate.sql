-- with: silver_sales, dim_products, dim_exchangerates
WITH prod1 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY product_surrogate_key) AS rn
                   FROM dim_products) WHERE rn = 1
), numbered AS (SELECT *, row_number() OVER () AS sale_id FROM silver_sales),
cand AS (
    SELECT n.sale_id, e.exchange_date, e.exchange_value,
           row_number() OVER (PARTITION BY n.sale_id ORDER BY e.exchange_date DESC, e.exchange_surrogate_key) AS rn
    FROM numbered n JOIN dim_exchangerates e
      ON upper(rtrim(n.currency_code)) = upper(rtrim(e.exchange_currency)) AND e.exchange_date <= n.order_date
     AND e.exchange_value IS NOT NULL
)
SELECT n.row_key, n.order_date, n.currency_code, c.exchange_date AS exchange_date_used, c.exchange_value,
       CAST(round(p.unit_price_usd * n.quantity * c.exchange_value, 2) AS DECIMAL(10,2)) AS product_price_local_currency
FROM numbered n LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (sale_id)
LEFT JOIN prod1 p ON n.product_key = p.product_key
