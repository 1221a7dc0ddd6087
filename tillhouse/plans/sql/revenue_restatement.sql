-- with: line_versions, silver_products
-- Every report covers the versions valid at the end of its month; rows where it differs from the one before.
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(valid_from) FROM line_versions)),
                                       (SELECT max(greatest(valid_from, valid_to)) FROM line_versions), INTERVAL 1 MONTH)) AS DATE) AS report_month
), valued AS (
    SELECT CAST(date_trunc('month', v.order_date) AS DATE) AS order_month, v.valid_from, v.valid_to, v.quantity * p.unit_price_usd AS revenue
    FROM line_versions v LEFT JOIN silver_products p USING (product_key)
), reports AS (
    SELECT o.order_month, m.report_month, count(v.valid_from) AS lines, coalesce(sum(v.revenue), 0) AS revenue_usd
    FROM (SELECT DISTINCT order_month FROM valued) o CROSS JOIN months m
    LEFT JOIN valued v ON v.order_month = o.order_month AND v.valid_from < m.report_month + INTERVAL 1 MONTH
                      AND (v.valid_to IS NULL OR v.valid_to >= m.report_month + INTERVAL 1 MONTH)
    GROUP BY ALL
), compared AS (
    SELECT *, lines - lag(lines, 1, 0) OVER w AS lines_change, revenue_usd - lag(revenue_usd, 1, 0) OVER w AS change_usd
    FROM reports WINDOW w AS (PARTITION BY order_month ORDER BY report_month)
)
SELECT order_month, report_month, lines, revenue_usd, lines_change, change_usd FROM compared WHERE lines_change <> 0 OR change_usd <> 0
