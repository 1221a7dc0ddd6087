-- with: silver_sales
WITH held AS (SELECT DISTINCT order_number, product_key FROM silver_sales WHERE order_number IS NOT NULL),
counts AS (SELECT product_key, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_number = b.order_number AND a.product_key < b.product_key GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_number) FROM held) / (a.orders * b.orders) AS lift
FROM pairs JOIN counts a ON product_a = a.product_key JOIN counts b ON product_b = b.product_key
