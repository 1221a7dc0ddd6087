SELECT 'subcategories' AS source, status, count(*) AS fetches, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched, coalesce(status = 200, false) AS loadable
FROM erp_subcategory_responses GROUP BY status
UNION ALL
SELECT 'currencies', status, count(*), min(fetched_at), max(fetched_at), coalesce(status = 200, false)
FROM fin_currency_pages GROUP BY status
