SELECT rate_date, currency, exchange, TIMESTAMP '2025-01-31 00:00:00' AS dwh_create_date FROM fin_exchange_rates
