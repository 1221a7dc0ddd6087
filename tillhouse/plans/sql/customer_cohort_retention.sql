-- with: fact_wide
WITH active AS (
    SELECT DISTINCT customer_business_key AS ck, date_trunc('month', order_date)::DATE AS m
    FROM fact_wide WHERE customer_key IS NOT NULL
), cohorts AS (SELECT ck, min(m) AS cohort_month FROM active GROUP BY ck),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (ck) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2
