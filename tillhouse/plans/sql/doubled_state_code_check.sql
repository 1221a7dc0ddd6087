SELECT state_code, count(*) AS rows FROM crm_customers
WHERE length(state_code) >= 2 AND substr(state_code, 1, 1) = substr(state_code, 2, 1) GROUP BY 1
