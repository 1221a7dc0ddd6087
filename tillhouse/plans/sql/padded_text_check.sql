SELECT 'crm_customers' AS table_name, column_name, count(*) FILTER (WHERE v LIKE ' %') AS leading,
       count(*) FILTER (WHERE v LIKE '% ') AS trailing
FROM (UNPIVOT (SELECT gender, name, city, state_code, state, zip_code, country, continent FROM crm_customers)
      ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name
UNION ALL
SELECT 'pos_stores', column_name, count(*) FILTER (WHERE v LIKE ' %'), count(*) FILTER (WHERE v LIKE '% ')
FROM (UNPIVOT (SELECT country, state, open_date FROM pos_stores) ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
UNION ALL
SELECT 'erp_products', column_name, count(*) FILTER (WHERE v LIKE ' %'), count(*) FILTER (WHERE v LIKE '% ')
FROM (UNPIVOT (SELECT product_name, brand, color, unit_cost_usd, unit_price_usd FROM erp_products)
      ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name
