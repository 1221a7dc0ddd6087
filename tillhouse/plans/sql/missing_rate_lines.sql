-- with: silver_sales
SELECT upper(rtrim(currency_code)) AS currency, date_trunc('month', order_date)::DATE AS month, count(*) AS lines
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM fin_exchange_rates r
                  WHERE r.rate_date = s.order_date AND upper(rtrim(r.currency)) = upper(rtrim(s.currency_code)))
GROUP BY 1, 2
