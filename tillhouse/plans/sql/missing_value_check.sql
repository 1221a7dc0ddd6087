-- NULLs per column of every landed table, with the table's row count.
SELECT 'pos_sales_extract' AS table_name, 'extract_file' AS column_name, count(*) FILTER (WHERE "extract_file" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'landed_at' AS column_name, count(*) FILTER (WHERE "landed_at" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'order_number' AS column_name, count(*) FILTER (WHERE "order_number" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'line_item' AS column_name, count(*) FILTER (WHERE "line_item" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE "order_date" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'delivery_date' AS column_name, count(*) FILTER (WHERE "delivery_date" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE "customer_key" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'store_key' AS column_name, count(*) FILTER (WHERE "store_key" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'product_key' AS column_name, count(*) FILTER (WHERE "product_key" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE "quantity" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'pos_sales_extract' AS table_name, 'currency_code' AS column_name, count(*) FILTER (WHERE "currency_code" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_sales_extract
UNION ALL SELECT 'crm_customers' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE "customer_key" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE "state_code" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'zip_code' AS column_name, count(*) FILTER (WHERE "zip_code" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE "country" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'continent' AS column_name, count(*) FILTER (WHERE "continent" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'birthday' AS column_name, count(*) FILTER (WHERE "birthday" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'start_date' AS column_name, count(*) FILTER (WHERE "start_date" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'end_date' AS column_name, count(*) FILTER (WHERE "end_date" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customers' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE "is_active" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customers
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'change_file' AS column_name, count(*) FILTER (WHERE "change_file" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'line_number' AS column_name, count(*) FILTER (WHERE "line_number" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'landed_at' AS column_name, count(*) FILTER (WHERE "landed_at" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE "customer_key" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE "state_code" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'zip_code' AS column_name, count(*) FILTER (WHERE "zip_code" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE "country" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'continent' AS column_name, count(*) FILTER (WHERE "continent" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'crm_customer_changes' AS table_name, 'birthday' AS column_name, count(*) FILTER (WHERE "birthday" IS NULL) AS null_rows, count(*) AS total_rows FROM crm_customer_changes
UNION ALL SELECT 'pos_stores' AS table_name, 'store_key' AS column_name, count(*) FILTER (WHERE "store_key" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_stores
UNION ALL SELECT 'pos_stores' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE "country" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_stores
UNION ALL SELECT 'pos_stores' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_stores
UNION ALL SELECT 'pos_stores' AS table_name, 'square_meters' AS column_name, count(*) FILTER (WHERE "square_meters" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_stores
UNION ALL SELECT 'pos_stores' AS table_name, 'open_date' AS column_name, count(*) FILTER (WHERE "open_date" IS NULL) AS null_rows, count(*) AS total_rows FROM pos_stores
UNION ALL SELECT 'erp_products' AS table_name, 'product_key' AS column_name, count(*) FILTER (WHERE "product_key" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_products
UNION ALL SELECT 'erp_products' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE "product_name" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_products
UNION ALL SELECT 'erp_products' AS table_name, 'brand' AS column_name, count(*) FILTER (WHERE "brand" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_products
UNION ALL SELECT 'erp_products' AS table_name, 'color' AS column_name, count(*) FILTER (WHERE "color" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_products
UNION ALL SELECT 'erp_products' AS table_name, 'unit_cost_usd' AS column_name, count(*) FILTER (WHERE "unit_cost_usd" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_products
UNION ALL SELECT 'erp_products' AS table_name, 'unit_price_usd' AS column_name, count(*) FILTER (WHERE "unit_price_usd" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_products
UNION ALL SELECT 'erp_products' AS table_name, 'subcategory_key' AS column_name, count(*) FILTER (WHERE "subcategory_key" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_products
UNION ALL SELECT 'erp_products' AS table_name, 'category_key' AS column_name, count(*) FILTER (WHERE "category_key" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_products
UNION ALL SELECT 'erp_category_files' AS table_name, 'file_name' AS column_name, count(*) FILTER (WHERE "file_name" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_category_files
UNION ALL SELECT 'erp_category_files' AS table_name, 'landed_at' AS column_name, count(*) FILTER (WHERE "landed_at" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_category_files
UNION ALL SELECT 'erp_category_files' AS table_name, 'body' AS column_name, count(*) FILTER (WHERE "body" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_category_files
UNION ALL SELECT 'erp_subcategory_responses' AS table_name, 'url' AS column_name, count(*) FILTER (WHERE "url" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_subcategory_responses
UNION ALL SELECT 'erp_subcategory_responses' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_subcategory_responses
UNION ALL SELECT 'erp_subcategory_responses' AS table_name, 'fetched_at' AS column_name, count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_subcategory_responses
UNION ALL SELECT 'erp_subcategory_responses' AS table_name, 'body' AS column_name, count(*) FILTER (WHERE "body" IS NULL) AS null_rows, count(*) AS total_rows FROM erp_subcategory_responses
UNION ALL SELECT 'fin_currency_pages' AS table_name, 'url' AS column_name, count(*) FILTER (WHERE "url" IS NULL) AS null_rows, count(*) AS total_rows FROM fin_currency_pages
UNION ALL SELECT 'fin_currency_pages' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS null_rows, count(*) AS total_rows FROM fin_currency_pages
UNION ALL SELECT 'fin_currency_pages' AS table_name, 'fetched_at' AS column_name, count(*) FILTER (WHERE "fetched_at" IS NULL) AS null_rows, count(*) AS total_rows FROM fin_currency_pages
UNION ALL SELECT 'fin_currency_pages' AS table_name, 'html' AS column_name, count(*) FILTER (WHERE "html" IS NULL) AS null_rows, count(*) AS total_rows FROM fin_currency_pages
UNION ALL SELECT 'fin_exchange_rates' AS table_name, 'rate_date' AS column_name, count(*) FILTER (WHERE "rate_date" IS NULL) AS null_rows, count(*) AS total_rows FROM fin_exchange_rates
UNION ALL SELECT 'fin_exchange_rates' AS table_name, 'currency' AS column_name, count(*) FILTER (WHERE "currency" IS NULL) AS null_rows, count(*) AS total_rows FROM fin_exchange_rates
UNION ALL SELECT 'fin_exchange_rates' AS table_name, 'exchange' AS column_name, count(*) FILTER (WHERE "exchange" IS NULL) AS null_rows, count(*) AS total_rows FROM fin_exchange_rates
UNION ALL SELECT 'etl_run_log' AS table_name, 'run_id' AS column_name, count(*) FILTER (WHERE "run_id" IS NULL) AS null_rows, count(*) AS total_rows FROM etl_run_log
UNION ALL SELECT 'etl_run_log' AS table_name, 'layer' AS column_name, count(*) FILTER (WHERE "layer" IS NULL) AS null_rows, count(*) AS total_rows FROM etl_run_log
UNION ALL SELECT 'etl_run_log' AS table_name, 'step' AS column_name, count(*) FILTER (WHERE "step" IS NULL) AS null_rows, count(*) AS total_rows FROM etl_run_log
UNION ALL SELECT 'etl_run_log' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS null_rows, count(*) AS total_rows FROM etl_run_log
UNION ALL SELECT 'etl_run_log' AS table_name, 'started' AS column_name, count(*) FILTER (WHERE "started" IS NULL) AS null_rows, count(*) AS total_rows FROM etl_run_log
UNION ALL SELECT 'etl_run_log' AS table_name, 'ended' AS column_name, count(*) FILTER (WHERE "ended" IS NULL) AS null_rows, count(*) AS total_rows FROM etl_run_log
UNION ALL SELECT 'etl_run_log' AS table_name, 'message' AS column_name, count(*) FILTER (WHERE "message" IS NULL) AS null_rows, count(*) AS total_rows FROM etl_run_log
