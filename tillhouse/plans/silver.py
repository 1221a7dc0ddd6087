"""Silver layer: each bronze table cleansed by its rules, with a load stamp.

Transforms are pure ``DataFrame -> DataFrame`` functions with the run date
``as_of`` as an argument. ``rules="reference"`` keeps the established mappings,
including their known quirks (substring matches such as 'Australia' containing
'us'); the ``*_corrected`` variants match whole values instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import midnight
from tillhouse.functions.money import parse_money
from tillhouse.functions.rules import first_match, whole_value_match
from tillhouse.functions.text import blank_characters, fold_accents, fold_text, norm_text
from tillhouse.operators.dedup import first_per_group, keep_max_with_ties
from tillhouse.operators.ordering import By
from tillhouse.plans import bronze
from tillhouse.schemas import (
    BRONZE_SALES_COLUMNS, CATEGORY_COLUMNS, CURRENCY_TEXT_COLUMNS, CUSTOMER_COLUMNS, PRODUCT_COLUMNS,
    RATE_COLUMNS, STORE_COLUMNS, SUBCATEGORY_COLUMNS,
)
from tillhouse.sources.landed import Landed

DEFAULT_AS_OF = dt.date(2025, 1, 31)
EARLIEST_BIRTHDAY = dt.date(1920, 1, 1)


def load_stamp(as_of: dt.date) -> Column:
    """The run date at midnight, as the silver load timestamp."""
    return midnight(as_of).alias("dwh_create_date")


def patch_by_key(key: str, column: str, patches: dict) -> Column:
    """``column`` overridden for the listed keys, whatever its value."""
    expr = None
    for k, v in patches.items():
        cond = F.col(key) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.col(column)).alias(column)


# ---------------------------------------------------------------------------
# Customers
# ---------------------------------------------------------------------------

# Gender: lower-cased value starting with 'm' or 'f' (no trimming first).
GENDER_RULES = [("startswith", ["m"], "Male"), ("startswith", ["f"], "Female")]
# State codes forced from the state name (compared ignoring case and trailing spaces).
STATE_CODES = {
    "northern territory": "NT",
    "south australia": "SA",
    "victoria": "VIC",
    "western australia": "WA",
}


def forced_state_code(state: str, code: str) -> Column:
    mapped = F.element_at(F.create_map(*[F.lit(x) for kv in STATE_CODES.items() for x in kv]),
                          norm_text(state))
    return F.coalesce(mapped, F.col(code))


def silver_customers(bronze_customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers with a plausible birthday, standard gender, folded text and forced state codes."""
    kept = bronze_customers.filter(F.col("birthday").between(F.lit(EARLIEST_BIRTHDAY), F.lit(as_of)))
    out = {
        "gender": first_match("gender", GENDER_RULES, "N/A"),
        "name": fold_text("name"),
        "city": fold_text("city"),
        "state_code": forced_state_code("state", "state_code"),
        "state": fold_text("state"),
    }
    return kept.select(*[(out[c].alias(c) if c in out else F.col(c)) for c in CUSTOMER_COLUMNS],
                       load_stamp(as_of))


# ---------------------------------------------------------------------------
# Categories
# ---------------------------------------------------------------------------

# Seasonal flag: lower-cased value containing 'n', else containing 'y'.
SEASONAL_RULES = [("contains", ["n"], "No"), ("contains", ["y"], "Yes")]
# Category status: containing 'active' or 'yes', else containing 'no'.
STATUS_RULES = [("contains", ["active", "yes"], "Active"), ("contains", ["no"], "Inactive")]
# Whole-value flags after trimming and lower-casing.
SEASONAL_VALUES = [(["y", "yes"], "Yes"), (["n", "no"], "No")]
STATUS_VALUES = [(["active", "yes"], "Active"), (["inactive", "no"], "Inactive")]
MANAGER_SYMBOLS = "@=-"


def valid_categories(bronze_categories: DataFrame) -> DataFrame:
    """Rows with a name, a type and a manager without digits."""
    return bronze_categories.filter(
        F.col("category_name").isNotNull() & F.col("category_type").isNotNull()
        & F.col("category_manager").isNotNull() & ~F.col("category_manager").rlike("[0-9]"))


def silver_categories(bronze_categories: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      corrected: bool = False) -> DataFrame:
    """Valid categories, newest rows per key with ties, trimmed names, blanked manager symbols, flags."""
    newest = keep_max_with_ties(valid_categories(bronze_categories), ["category_key"], "created_date")
    if corrected:
        seasonal = whole_value_match("is_seasonal", SEASONAL_VALUES, "N/A")
        status = whole_value_match("category_status", STATUS_VALUES, "N/A")
    else:
        seasonal = first_match("is_seasonal", SEASONAL_RULES, "N/A")
        status = first_match("category_status", STATUS_RULES, "N/A")
    out = {
        "category_name": F.trim("category_name"),
        "category_manager": blank_characters("category_manager", MANAGER_SYMBOLS),
        "is_seasonal": seasonal,
        "category_status": status,
    }
    return newest.select(*[(out[c].alias(c) if c in out else F.col(c)) for c in CATEGORY_COLUMNS],
                         load_stamp(as_of))


# ---------------------------------------------------------------------------
# Products
# ---------------------------------------------------------------------------


def silver_products(bronze_products: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Products whose cost and price both parse as money; grey spellings unified."""
    parsed = bronze_products.select(
        *[F.col(c) for c in PRODUCT_COLUMNS if c not in ("unit_cost_usd", "unit_price_usd")],
        parse_money("unit_cost_usd").alias("unit_cost_usd"), parse_money("unit_price_usd").alias("unit_price_usd"))
    kept = parsed.filter(F.col("unit_cost_usd").isNotNull() & F.col("unit_price_usd").isNotNull())
    color = F.when(norm_text("color") == "grey", F.lit("Gray")).otherwise(F.col("color"))
    return kept.select(
        F.col("product_key").cast("bigint").alias("product_key"), "product_name", "brand", color.alias("color"),
        "unit_cost_usd", "unit_price_usd", F.col("subcategory_key").cast("bigint").alias("subcategory_key"),
        F.col("category_key").cast("bigint").alias("category_key"), load_stamp(as_of))


# ---------------------------------------------------------------------------
# Subcategories
# ---------------------------------------------------------------------------

# Known bad product counts, overridden by subcategory key.
PRODUCT_COUNT_PATCHES = {205: 55, 806: 51}


def silver_subcategories(bronze_subcategories: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One newest row per subcategory (created, then updated date), known counts patched."""
    dated = bronze_subcategories.filter(F.col("created_date").isNotNull() | F.col("updated_date").isNotNull())
    newest = first_per_group(dated.select(*SUBCATEGORY_COLUMNS), ["subcategory_key"],
                             [By("created_date", descending=True), By("updated_date", descending=True)])
    return newest.select(
        *[(patch_by_key("subcategory_key", c, PRODUCT_COUNT_PATCHES) if c == "product_count" else F.col(c))
          for c in SUBCATEGORY_COLUMNS], load_stamp(as_of))


# ---------------------------------------------------------------------------
# Stores
# ---------------------------------------------------------------------------

# Country spellings, first match wins on the lower-cased value.
COUNTRY_RULES = [
    ("contains", ["can"], "Canada"),
    ("contains", ["itl"], "Italy"),
    ("contains", ["united kingdom", "uk"], "United Kingdom"),
    ("contains", ["united states", "us"], "United States"),
]
# Whole-value country aliases after trimming and lower-casing.
COUNTRY_VALUES = [
    (["can", "canada"], "Canada"),
    (["itl", "italy"], "Italy"),
    (["uk", "united kingdom"], "United Kingdom"),
    (["us", "usa", "united states"], "United States"),
]
STATE_BLANKED = "éü"
SQUARE_METER_PATCHES = {13: 500, 59: 700}
OPEN_DATE_PATCHES = {19: dt.date(2010, 9, 1)}


def silver_stores(bronze_stores: DataFrame, as_of: dt.date = DEFAULT_AS_OF, corrected: bool = False) -> DataFrame:
    """Stores with standard countries, cleaned states and three known values patched; no row dropped."""
    if corrected:
        country = whole_value_match("country", COUNTRY_VALUES, F.col("country"))
        state = fold_accents("state")
    else:
        country = first_match("country", COUNTRY_RULES, F.col("country"))
        state = blank_characters("state", STATE_BLANKED)
    return bronze_stores.select(
        "store_key", country.alias("country"), state.alias("state"),
        patch_by_key("store_key", "square_meters", SQUARE_METER_PATCHES),
        patch_by_key("store_key", "open_date", OPEN_DATE_PATCHES), load_stamp(as_of))


# ---------------------------------------------------------------------------
# Straight copies
# ---------------------------------------------------------------------------


def silver_copy(bronze_table: DataFrame, columns: list[str], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every row and column unchanged, plus the load stamp."""
    return bronze_table.select(*columns, load_stamp(as_of))


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables
# ---------------------------------------------------------------------------


class BronzeInputs:
    """The bronze tables derived from one folder of landed sources, built lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.landed = Landed(spark, source_dir)

    @property
    def customers(self) -> DataFrame:
        return bronze.customer_history(self.landed.crm_customers, self.landed.crm_customer_changes)

    @property
    def categories(self) -> DataFrame:
        return bronze.category_records(self.landed.erp_category_files)

    @property
    def subcategories(self) -> DataFrame:
        return bronze.subcategory_records(self.landed.erp_subcategory_responses)

    @property
    def products(self) -> DataFrame:
        return bronze.products_from_source(self.landed.erp_products)

    @property
    def stores(self) -> DataFrame:
        return bronze.stores_from_source(self.landed.pos_stores)

    @property
    def currencies(self) -> DataFrame:
        return bronze.currencies_from_pages(self.landed.fin_currency_pages)

    @property
    def rates(self) -> DataFrame:
        return self.landed.fin_exchange_rates.select(*RATE_COLUMNS)

    @property
    def sales(self) -> DataFrame:
        return bronze.plan_sales_append(self.landed.pos_sales_extract).appended.select(*BRONZE_SALES_COLUMNS)


def silver_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers from the type 2 customer history."""
    return silver_customers(BronzeInputs(spark, source_dir).customers)


def silver_categories_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver categories from the latest landed category file."""
    return silver_categories(BronzeInputs(spark, source_dir).categories)


def silver_categories_corrected_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver categories with whole-value flag matching."""
    return silver_categories(BronzeInputs(spark, source_dir).categories, corrected=True)


def silver_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products: parsed money, unified grey."""
    return silver_products(BronzeInputs(spark, source_dir).products)


def silver_subcategories_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver subcategories: newest row per key, known counts patched."""
    return silver_subcategories(BronzeInputs(spark, source_dir).subcategories)


def silver_currencies_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver currencies: the bronze currency table with a load stamp."""
    return silver_copy(BronzeInputs(spark, source_dir).currencies, CURRENCY_TEXT_COLUMNS)


def silver_exchange_rates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver exchange rates: every landed rate row with a load stamp."""
    return silver_copy(BronzeInputs(spark, source_dir).rates, RATE_COLUMNS)


def silver_stores_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver stores with the established country and state rules."""
    return silver_stores(BronzeInputs(spark, source_dir).stores)


def silver_stores_corrected_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver stores with whole-alias countries and folded accents."""
    return silver_stores(BronzeInputs(spark, source_dir).stores, corrected=True)


def silver_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales: the whole bronze sales table with a load stamp."""
    return silver_copy(BronzeInputs(spark, source_dir).sales, BRONZE_SALES_COLUMNS)


STORE_COLUMNS_OUT = STORE_COLUMNS + ["dwh_create_date"]
