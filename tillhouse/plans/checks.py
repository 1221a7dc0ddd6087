"""Data-quality checks over the landed, silver and gold tables.

Profiling checks expose inconsistent spellings and planted defects in the landed
data; layer reports gather every check of a layer into one table of
(layer, table, check, violations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_text, parse_month_day_year
from tillhouse.functions.money import money_text_is_valid, parse_money
from tillhouse.operators.quality import (
    count_flags, key_check, null_counts, padded_counts, string_columns, value_frequencies,
)
from tillhouse.plans.gold import StarSchema
from tillhouse.plans.silver import BronzeInputs
from tillhouse.sources.landed import LANDED_TABLES, Landed

# Characters allowed in names and places: plain ASCII letters, digits and space.
PLAIN_TEXT = r"^[A-Za-z0-9 ]*\z"
# Characters that may appear in money text.
MONEY_CHARACTERS = r"^[0-9.,$()\- ]*\z"


def categorical_value_profile_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values and frequencies of the coded columns of the landed tables."""
    landed = Landed(spark, source_dir)
    parts = [
        value_frequencies(landed.crm_customers, "crm_customers", ["gender", "is_active"]),
        value_frequencies(landed.erp_products, "erp_products", ["color", "brand"]),
        value_frequencies(landed.pos_sales_extract, "pos_sales_extract", ["currency_code", "line_item", "store_key"]),
        value_frequencies(landed.pos_stores, "pos_stores", ["country"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def state_code_conflicts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """States recorded with more than one state code, one row per conflicting pair."""
    rows = Landed(spark, source_dir).crm_customers.filter(F.col("state").isNotNull() & F.col("state_code").isNotNull())
    pairs = rows.groupBy("state", "state_code").agg(F.count(F.lit(1)).alias("rows"))
    codes = pairs.groupBy("state").agg(F.count(F.lit(1)).alias("codes")).filter(F.col("codes") > 1)
    return pairs.join(codes, "state").select("state", "state_code", "rows", "codes")


def padded_text_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading and trailing spaces per text column of customers, stores and products."""
    landed = Landed(spark, source_dir)
    return (padded_counts(landed.crm_customers, "crm_customers")
            .unionByName(padded_counts(landed.pos_stores, "pos_stores"))
            .unionByName(padded_counts(landed.erp_products, "erp_products")))


def nonstandard_characters(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    pairs = value_frequencies(df, table, columns)
    return pairs.filter(F.col("value").isNotNull() & ~F.col("value").rlike(PLAIN_TEXT))


def nonstandard_character_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name and place values with characters other than ASCII letters, digits and spaces."""
    landed = Landed(spark, source_dir)
    return (nonstandard_characters(landed.crm_customers, "crm_customers", ["name", "city", "state"])
            .unionByName(nonstandard_characters(landed.pos_stores, "pos_stores", ["country", "state"]))
            .unionByName(nonstandard_characters(landed.erp_products, "erp_products", ["product_name"])))


def doubled_state_code_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """State codes whose first two characters are equal."""
    code = F.col("state_code")
    rows = Landed(spark, source_dir).crm_customers.filter(
        code.isNotNull() & (F.length(code) >= 2) & (F.substring(code, 1, 1) == F.substring(code, 2, 1)))
    return rows.groupBy("state_code").agg(F.count(F.lit(1)).alias("rows"))


def missing_value_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column of every landed table."""
    landed = Landed(spark, source_dir)
    out = None
    for name in LANDED_TABLES:
        part = null_counts(landed.table(name), name)
        out = part if out is None else out.unionByName(part)
    return out


def numeric_range_check(bronze: BronzeInputs) -> DataFrame:
    """Eleven range checks over sales, stores, subcategories and products (NULLs never violate)."""
    sales = bronze.landed.pos_sales_extract
    s = count_flags(sales, "pos_sales_extract", {
        "quantity_not_positive": {"violations": F.col("quantity") <= 0},
        "order_number_negative": {"violations": F.col("order_number") < 0},
        "customer_key_negative": {"violations": F.col("customer_key") < 0},
        "store_key_negative": {"violations": F.col("store_key") < 0},
        "product_key_negative": {"violations": F.col("product_key") < 0},
    }, id_name="check_name")
    st = count_flags(bronze.landed.pos_stores, "pos_stores", {
        "square_meters_not_positive": {"violations": F.col("square_meters") <= 0}}, id_name="check_name")
    sub = count_flags(bronze.subcategories, "erp_subcategory", {
        "product_count_not_positive": {"violations": F.col("product_count") <= 0},
        "avg_unit_price_not_positive": {"violations": F.col("avg_unit_price") <= 0},
    }, id_name="check_name")
    cost, price = parse_money("unit_cost_usd"), parse_money("unit_price_usd")
    prod = count_flags(bronze.landed.erp_products, "erp_products", {
        "unit_cost_negative": {"violations": cost < 0},
        "unit_price_negative": {"violations": price < 0},
        "cost_above_price": {"violations": cost > price},
    }, id_name="check_name")
    return s.unionByName(st).unionByName(sub).unionByName(prod).select("table_name", "check_name", "violations")


def numeric_range_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric values outside their valid range, counted per check."""
    return numeric_range_check(BronzeInputs(spark, source_dir))


def year_range_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth years outside 1925-2020 and store opening dates missing or outside 1990-2020."""
    landed = Landed(spark, source_dir)
    b = F.col("birthday")
    customers = landed.crm_customers.filter(b.isNotNull() & ((F.year(b) < 1925) | (F.year(b) > 2020))).select(
        F.lit("crm_customers").alias("table_name"), F.col("customer_key").alias("key_value"),
        date_text(b).alias("value"))
    opened = parse_month_day_year("open_date")
    stores = landed.pos_stores.filter(opened.isNull() | (F.year(opened) < 1990) | (F.year(opened) > 2020)).select(
        F.lit("pos_stores").alias("table_name"), F.col("store_key").alias("key_value"), F.col("open_date").alias("value"))
    return customers.unionByName(stores)


def money_format_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost and price texts with parentheses, zero, commas, stray characters or no parse."""
    products = Landed(spark, source_dir).erp_products
    parts = []
    for column in ("unit_cost_usd", "unit_price_usd"):
        t = F.col(column)
        flagged = products.filter(t.isNotNull()).select(
            "product_key", F.lit(column).alias("column_name"), t.alias("raw_value"),
            (t.contains("(") | t.contains(")")).alias("has_parenthesis"),
            (F.trim(t) == "0.0").alias("is_zero_text"), t.contains(",").alias("has_comma"),
            (~t.rlike(MONEY_CHARACTERS)).alias("has_stray"), (~money_text_is_valid(t)).alias("unparseable"))
        parts.append(flagged.filter(F.col("has_parenthesis") | F.col("is_zero_text") | F.col("has_comma")
                                    | F.col("has_stray") | F.col("unparseable")))
    return parts[0].unionByName(parts[1])


def hyphenated_zipcode_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer postcodes containing a hyphen, per customer, postcode and country."""
    rows = Landed(spark, source_dir).crm_customers.filter(F.col("zip_code").contains("-"))
    return rows.groupBy("customer_key", "zip_code", "country").agg(F.count(F.lit(1)).alias("rows"))


def customer_key_versions_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with several rows in the base file: versions, active ones and exact repeats."""
    rows = Landed(spark, source_dir).crm_customers
    cols = rows.columns
    return rows.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("versions"), F.count(F.when(F.col("is_active") == 1, 1)).alias("active_versions"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*cols))).alias("repeated_rows"),
    ).filter(F.col("versions") > 1)


def silver_primary_key_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or missing keys in the silver tables (customers: active versions only)."""
    m = StarSchema(spark, source_dir)
    return (key_check(m.silver_products, "silver_products", "product_key")
            .unionByName(key_check(m.silver_subcategories, "silver_subcategories", "subcategory_key"))
            .unionByName(key_check(m.silver_categories, "silver_categories", "category_key"))
            .unionByName(key_check(m.silver_stores, "silver_stores", "store_key"))
            .unionByName(key_check(m.silver_customers.filter(F.col("is_active") == 1), "silver_customers",
                                   "customer_key")))


def orphan_fact_check(fact: DataFrame) -> DataFrame:
    """Facts per dimension whose surrogate key is NULL, as rows and as distinct sales."""
    dims = [("product", "product_key"), ("customer", "customer_key"), ("store", "store_key"),
            ("exchange", "exchange_key")]
    # One row per sale first, so that counting sales takes no distinct count per dimension.
    sales = fact.groupBy("row_key").agg(*[F.count(F.when(F.col(key).isNull(), 1)).alias(name) for name, key in dims])
    aggs = []
    for name, _ in dims:
        aggs += [F.coalesce(F.sum(name), F.lit(0)).alias(f"{name}_rows"),
                 F.count(F.when((F.col(name) > 0) & F.col("row_key").isNotNull(), 1)).alias(f"{name}_sales")]
    row = sales.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("dimension"), F.col(f"{n}_rows").alias("orphan_rows"),
                 F.col(f"{n}_sales").alias("orphan_sales")) for n, _ in dims])).alias("_r")).select("_r.*")


def orphan_fact_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unresolved dimension keys in the sales fact, per dimension."""
    return orphan_fact_check(StarSchema(spark, source_dir).fact_sales())


def gold_quality(model: StarSchema, fact: DataFrame) -> DataFrame:
    """Unique, present surrogate keys in every dimension and resolved keys in the fact."""
    parts = []
    for table, key, dim in (("dim_products", "product_surrogate_key", model.dim_products),
                            ("dim_customers", "customer_surrogate_key", model.dim_customers),
                            ("dim_exchangerates", "exchange_surrogate_key", model.dim_exchangerates),
                            ("dim_stores", "store_surrogate_key", model.dim_stores)):
        dup = dim.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").agg(
            F.count(F.lit(1)).alias("v")).select(F.lit("duplicate_surrogate_key").alias("check_name"), "v")
        nul = dim.agg(F.count(F.when(F.col(key).isNull(), 1)).alias("v")).select(
            F.lit("null_surrogate_key").alias("check_name"), "v")
        parts.append(dup.unionByName(nul).select(F.lit(table).alias("table_name"), "check_name", "v"))
    fact_nulls = count_flags(fact, "fact_sales", {
        f"null_{k}": {"v": F.col(k).isNull()} for k in ("customer_key", "product_key", "store_key", "exchange_key")
    }, id_name="check_name")
    parts.append(fact_nulls.select("table_name", "check_name", "v"))
    dup_rows = fact.filter(F.col("row_key").isNotNull()).groupBy("row_key").count().filter("count > 1").agg(
        F.count(F.lit(1)).alias("v")).select(F.lit("fact_sales").alias("table_name"),
                                             F.lit("duplicate_row_key").alias("check_name"), "v")
    parts.append(dup_rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit("gold").alias("layer"), "table_name", "check_name",
                      F.col("v").cast("bigint").alias("violations"))


def gold_quality_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold layer's checks: 13 rows of (layer, table, check, violations)."""
    m = StarSchema(spark, source_dir)
    return gold_quality(m, m.fact_sales())


# ---------------------------------------------------------------------------
# Layer reports of the profiling checks
# ---------------------------------------------------------------------------


def _layer_checks(layer: str, customers: DataFrame, stores: DataFrame, products_text: DataFrame,
                  subcategories: DataFrame, categories: DataFrame, sales: DataFrame, rates: DataFrame,
                  currencies: DataFrame, products_money_text: bool) -> DataFrame:
    """The profiling checks of one layer as (layer, table, check, violations)."""
    parts = []

    def add(df: DataFrame, table: str, flags: dict):
        parts.append(count_flags(df, table, {k: {"violations": v} for k, v in flags.items()}, id_name="check_name"))

    def dup_count(df: DataFrame, table: str, key: str, check: str = "duplicate_key", where=None):
        rows = df.filter(where) if where is not None else df
        parts.append(rows.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
                     .agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "violations"))

    def padded(df: DataFrame, table: str):
        flags = {}
        for c in string_columns(df):
            flags[f"leading_space:{c}"] = F.col(c).startswith(" ")
            flags[f"trailing_space:{c}"] = F.col(c).endswith(" ")
        add(df, table, flags)

    # customers
    b = F.col("birthday")
    code = F.col("state_code")
    add(customers, "crm_customers", {
        "null_key": F.col("customer_key").isNull(),
        "gender_not_standard": ~F.coalesce(F.col("gender").isin("Male", "Female", "N/A"), F.lit(False)),
        "birth_year_out_of_range": (F.year(b) < 1925) | (F.year(b) > 2020),
        "doubled_state_code": (F.length(code) >= 2) & (F.substring(code, 1, 1) == F.substring(code, 2, 1)),
        "hyphenated_zip_code": F.col("zip_code").contains("-"),
        "nonstandard_name": ~F.col("name").rlike(PLAIN_TEXT),
        "nonstandard_city": ~F.col("city").rlike(PLAIN_TEXT),
        "nonstandard_state": ~F.col("state").rlike(PLAIN_TEXT),
        "nonstandard_zip_code": ~F.col("zip_code").rlike(PLAIN_TEXT),
        "nonstandard_country": ~F.col("country").rlike(PLAIN_TEXT),
        "nonstandard_continent": ~F.col("continent").rlike(PLAIN_TEXT),
    })
    dup_count(customers, "crm_customers", "customer_key", "duplicate_active_key", F.col("is_active") == 1)
    conflicts = customers.filter(F.col("state").isNotNull() & code.isNotNull()).groupBy("state").agg(
        F.count_distinct("state_code").alias("n")).filter("n > 1").agg(F.count(F.lit(1)).alias("violations"))
    parts.append(conflicts.select(F.lit("crm_customers").alias("table_name"),
                                  F.lit("state_with_several_codes").alias("check_name"), "violations"))
    padded(customers, "crm_customers")
    # stores
    add(stores, "pos_stores", {
        "square_meters_not_positive": F.col("square_meters") <= 0,
        "open_date_missing_or_out_of_range": F.col("open_date").isNull() | (F.year("open_date") < 1990)
        | (F.year("open_date") > 2020),
        "nonstandard_country": ~F.col("country").rlike(PLAIN_TEXT),
        "nonstandard_state": ~F.col("state").rlike(PLAIN_TEXT),
    })
    dup_count(stores, "pos_stores", "store_key")
    padded(stores, "pos_stores")
    # products
    if products_money_text:
        cost, price = F.col("unit_cost_usd"), F.col("unit_price_usd")
        add(products_text, "erp_products", {
            "cost_with_parenthesis": cost.contains("("), "price_with_parenthesis": price.contains("("),
            "cost_with_comma": cost.contains(","), "price_with_comma": price.contains(","),
            "cost_unparseable": cost.isNotNull() & ~money_text_is_valid(cost),
            "price_unparseable": price.isNotNull() & ~money_text_is_valid(price),
            "cost_zero_text": F.trim(cost) == "0.0", "price_zero_text": F.trim(price) == "0.0",
            "cost_negative": parse_money(cost) < 0, "price_negative": parse_money(price) < 0,
            "null_brand": F.col("brand").isNull(), "null_color": F.col("color").isNull(),
        })
    else:
        add(products_text, "erp_products", {
            "cost_negative": F.col("unit_cost_usd") < 0, "price_negative": F.col("unit_price_usd") < 0,
            "cost_above_price": F.col("unit_cost_usd") > F.col("unit_price_usd"),
            "color_not_gray_spelling": F.lower(F.rtrim("color")) == "grey",
            "null_brand": F.col("brand").isNull(), "null_color": F.col("color").isNull(),
        })
    add(products_text, "erp_products", {"nonstandard_name": ~F.col("product_name").rlike(PLAIN_TEXT)})
    dup_count(products_text, "erp_products", "product_key")
    padded(products_text, "erp_products")
    # subcategories and categories
    add(subcategories, "erp_subcategory", {
        "product_count_not_positive": F.col("product_count") <= 0,
        "avg_unit_price_not_positive": F.col("avg_unit_price") <= 0,
        "no_dates": F.col("created_date").isNull() & F.col("updated_date").isNull(),
    })
    dup_count(subcategories, "erp_subcategory", "subcategory_key")
    padded(subcategories, "erp_subcategory")
    add(categories, "erp_category", {
        "null_name": F.col("category_name").isNull(), "null_type": F.col("category_type").isNull(),
        "manager_missing_or_with_digit": F.col("category_manager").isNull()
        | F.col("category_manager").rlike("[0-9]"),
        "manager_with_symbol": F.col("category_manager").rlike("[@=\\-]"),
    })
    dup_count(categories, "erp_category", "category_key")
    padded(categories, "erp_category")
    # sales, rates, currencies
    add(sales, "pos_sales", {
        "quantity_not_positive": F.col("quantity") <= 0, "null_row_key": F.col("row_key").isNull(),
        "null_customer_key": F.col("customer_key").isNull(), "null_currency": F.col("currency_code").isNull(),
        "null_order_date": F.col("order_date").isNull(), "null_delivery_date": F.col("delivery_date").isNull(),
        "store_key_negative": F.col("store_key") < 0, "product_key_negative": F.col("product_key") < 0,
        "currency_not_canonical": F.col("currency_code") != F.upper(F.trim("currency_code")),
        "delivery_before_order": F.col("delivery_date") < F.col("order_date"),
    })
    dup_count(sales, "pos_sales", "row_key")
    add(rates, "fin_exchange_rates", {"null_rate": F.col("exchange").isNull()})
    parts.append(rates.groupBy("rate_date", "currency").agg(F.count_distinct("exchange").alias("n"))
                 .filter("n > 1").agg(F.count(F.lit(1)).alias("violations"))
                 .select(F.lit("fin_exchange_rates").alias("table_name"),
                         F.lit("conflicting_rates").alias("check_name"), "violations"))
    add(currencies, "fin_currency_data", {
        "padded_country": F.col("country") != F.trim("country"),
        "active_status_not_boolean": ~F.upper(F.col("active_status")).isin("TRUE", "FALSE"),
    })
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(layer).alias("layer"), "table_name", "check_name",
                      F.col("violations").cast("bigint").alias("violations"))


def bronze_quality_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze profiling check, as (layer, table, check, violations)."""
    b = BronzeInputs(spark, source_dir)
    return _layer_checks("bronze", b.landed.crm_customers, b.stores, b.products, b.subcategories, b.categories,
                         b.sales, b.rates, b.currencies, products_money_text=True)


def silver_quality_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same profiling checks over the silver tables."""
    m = StarSchema(spark, source_dir)
    return _layer_checks("silver", m.silver_customers, m.silver_stores, m.silver_products, m.silver_subcategories,
                         m.silver_categories, m.silver_sales, m.silver_rates, m.silver_currencies,
                         products_money_text=False)
