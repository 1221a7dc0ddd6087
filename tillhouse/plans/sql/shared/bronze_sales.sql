-- Bronze sales: extract files in landing order. Files load whole until a loaded line has a padded row key;
-- from then on lines load when theirs sorts above the largest key of all earlier files.
WITH keyed AS (
    SELECT *, CASE WHEN order_number IS NOT NULL AND line_item IS NOT NULL
                   THEN format('{:07d}_{:03d}', order_number, line_item) END AS row_key
    FROM pos_sales_extract
), files AS (
    SELECT extract_file, landed_at, max(row_key) AS file_max FROM keyed GROUP BY ALL
), marks AS (
    SELECT extract_file, landed_at,
           max(file_max) OVER (ORDER BY landed_at, extract_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM files
)
SELECT k.order_number, k.line_item, k.order_date, k.delivery_date, k.customer_key, k.store_key, k.product_key,
       k.quantity, k.currency_code, k.row_key, k.extract_file, k.landed_at
FROM keyed k JOIN marks m USING (extract_file, landed_at)
WHERE m.mark IS NULL OR k.row_key > m.mark
