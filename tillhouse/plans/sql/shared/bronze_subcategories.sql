-- Bronze subcategories: the records of the latest status-200 API response.
WITH latest AS (
    SELECT body FROM erp_subcategory_responses WHERE status = 200 ORDER BY fetched_at DESC, url DESC LIMIT 1
), recs AS (
    SELECT unnest(from_json(body, '[{"SubcategoryKey": "VARCHAR", "Subcategory": "VARCHAR", "CategoryKey": "VARCHAR",
        "SubcategoryManager": "VARCHAR", "TargetMarketSegment": "VARCHAR", "ProductCount": "VARCHAR",
        "AvgUnitPrice": "VARCHAR", "SubcategoryStatus": "VARCHAR", "CreatedDate": "VARCHAR",
        "UpdatedDate": "VARCHAR"}]'), recursive := true) FROM latest
)
SELECT TRY_CAST(TRY_CAST(SubcategoryKey AS DECIMAL(38,6)) AS INTEGER) AS subcategory_key,
       Subcategory AS subcategory,
       TRY_CAST(TRY_CAST(CategoryKey AS DECIMAL(38,6)) AS INTEGER) AS category_key,
       SubcategoryManager AS subcategory_manager, TargetMarketSegment AS target_market_segment,
       TRY_CAST(TRY_CAST(ProductCount AS DECIMAL(38,6)) AS INTEGER) AS product_count,
       TRY_CAST(AvgUnitPrice AS DECIMAL(10,2)) AS avg_unit_price, SubcategoryStatus AS subcategory_status,
       CAST(try_strptime(substr(CreatedDate, 1, 10), '%Y-%m-%d') AS DATE) AS created_date,
       CAST(try_strptime(substr(UpdatedDate, 1, 10), '%Y-%m-%d') AS DATE) AS updated_date
FROM recs
