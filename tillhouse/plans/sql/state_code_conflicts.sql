WITH pairs AS (
    SELECT state, state_code, count(*) AS rows FROM crm_customers
    WHERE state IS NOT NULL AND state_code IS NOT NULL GROUP BY 1, 2
), codes AS (SELECT state, count(*) AS codes FROM pairs GROUP BY 1 HAVING count(*) > 1)
SELECT p.state, p.state_code, p.rows, c.codes FROM pairs p JOIN codes c USING (state)
