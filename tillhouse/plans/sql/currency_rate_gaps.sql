-- Days between a currency's rate days that have no usable rate, as runs.
WITH days AS (SELECT DISTINCT currency, rate_date FROM fin_exchange_rates WHERE exchange IS NOT NULL),
nxt AS (SELECT *, lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) AS next_day FROM days)
SELECT currency, CAST(rate_date + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(next_day - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(next_day - rate_date - 1 AS INTEGER) AS missing_days
FROM nxt WHERE next_day - rate_date > 1
