-- with: silver_rates
SELECT * FROM silver_rates
