-- Bronze categories: the records of the latest landed category file.
WITH latest AS (
    SELECT body FROM erp_category_files ORDER BY landed_at DESC, file_name DESC LIMIT 1
), recs AS (
    SELECT unnest(from_json(body, '[{"cat key": "VARCHAR", "cat": "VARCHAR", "mgr": "VARCHAR",
        "cat type": "VARCHAR", "seasonal": "VARCHAR", "Launched": "VARCHAR", "CategoryStatus": "VARCHAR",
        "Created": "VARCHAR", "Updated": "VARCHAR"}]'), recursive := true) FROM latest
)
SELECT TRY_CAST(TRY_CAST("cat key" AS DECIMAL(38,6)) AS INTEGER) AS category_key, "cat" AS category_name,
       mgr AS category_manager, "cat type" AS category_type, seasonal AS is_seasonal,
       TRY_CAST(TRY_CAST(Launched AS DECIMAL(38,6)) AS INTEGER) AS launch_year, CategoryStatus AS category_status,
       TRY_CAST(Created AS TIMESTAMP) AS created_date, TRY_CAST(Updated AS TIMESTAMP) AS updated_date
FROM recs
