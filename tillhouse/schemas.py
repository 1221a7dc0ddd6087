"""Table schemas of the warehouse layers, as Spark DDL strings.

Column names follow the landed sources. Money and rates are decimals, never doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Nine data columns of a point-of-sale extract line, in file order.
SALES_EXTRACT_COLUMNS = [
    "order_number", "line_item", "order_date", "delivery_date", "customer_key",
    "store_key", "product_key", "quantity", "currency_code",
]
SALES_EXTRACT_DDL = (
    "order_number bigint, line_item int, order_date date, delivery_date date, customer_key bigint, "
    "store_key bigint, product_key bigint, quantity int, currency_code string"
)
BRONZE_SALES_COLUMNS = SALES_EXTRACT_COLUMNS + ["row_key"]

CUSTOMER_COLUMNS = [
    "customer_key", "gender", "name", "city", "state_code", "state", "zip_code", "country",
    "continent", "birthday", "start_date", "end_date", "is_active",
]
CUSTOMER_DDL = (
    "customer_key bigint, gender string, name string, city string, state_code string, state string, "
    "zip_code string, country string, continent string, birthday date, start_date date, end_date date, "
    "is_active int"
)
# Fields a customer change line carries (birthday still as text).
CUSTOMER_CHANGE_FIELDS = [
    "gender", "name", "city", "state_code", "state", "zip_code", "country", "continent",
]

STORE_COLUMNS = ["store_key", "country", "state", "square_meters", "open_date"]

PRODUCT_COLUMNS = [
    "product_key", "product_name", "brand", "color", "unit_cost_usd", "unit_price_usd",
    "subcategory_key", "category_key",
]

SUBCATEGORY_COLUMNS = [
    "subcategory_key", "subcategory", "category_key", "subcategory_manager", "target_market_segment",
    "product_count", "avg_unit_price", "subcategory_status", "created_date", "updated_date",
]
SUBCATEGORY_DDL = (
    "subcategory_key int, subcategory string, category_key int, subcategory_manager string, "
    "target_market_segment string, product_count int, avg_unit_price decimal(10,2), "
    "subcategory_status string, created_date date, updated_date date"
)

CATEGORY_COLUMNS = [
    "category_key", "category_name", "category_manager", "category_type", "is_seasonal",
    "launch_year", "category_status", "created_date", "updated_date",
]
CATEGORY_DDL = (
    "category_key int, category_name string, category_manager string, category_type string, "
    "is_seasonal string, launch_year int, category_status string, created_date timestamp_ntz, "
    "updated_date timestamp_ntz"
)

CURRENCY_TEXT_COLUMNS = [
    "currency_key", "country", "currency_name", "iso_code", "currency_symbol", "active_status",
    "decimal_digits",
]
CURRENCY_DDL = (
    "currency_key int, country string, currency_name string, iso_code string, currency_symbol string, "
    "active_status string, decimal_digits int"
)

RATE_COLUMNS = ["rate_date", "currency", "exchange"]

ROW_COUNT_DDL = "layer string, table_name string, row_count bigint"


def struct(ddl: str) -> T.StructType:
    """A StructType from a DDL column list."""
    return T.StructType.fromDDL(ddl)
