"""Quarantine jobs: bad values recorded instead of silently dropped.

The established rules quarantine two things: customers with an impossible
birthday and products whose cost text does not parse. The corrected rules
record every row any silver validity filter drops, one finding per failed rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_text
from tillhouse.functions.money import money_text_is_valid, parse_money
from tillhouse.operators.quarantine import (
    FINDING_COLUMNS, append_findings, findings_from_rules, number_findings, stamp,
)
from tillhouse.plans.gold import StarSchema
from tillhouse.plans.silver import DEFAULT_AS_OF, EARLIEST_BIRTHDAY, BronzeInputs

# Reasons, worded as the quarantine tables have always recorded them.
BIRTHDAY_TOO_EARLY = "Birthday before 1900"
BIRTHDAY_IN_FUTURE = "Birthday in future"
COST_NEGATIVE = "Negative Price has been identified"
COST_NULL = "NULL value for the Price has been identified"
COST_UNKNOWN = "Unknown Error"
# Reasons of the corrected rules.
BIRTHDAY_MISSING = "Birthday missing"
BIRTHDAY_BEFORE_1920 = "Birthday before 1920"
NEGATIVE_AMOUNT = "Negative amount"
MISSING_VALUE = "Missing value"
INVALID_MANAGER = "Invalid manager"
MISSING_DATES = "Missing dates"

QUARANTINE_COLUMNS = ["quarantine_id", "business_key", "field_name", "field_value", "error_reason", "load_date"]


def customer_findings(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Birthdays before 1920-01-01 or after the run date; NULL birthdays are not findings."""
    b = F.col("birthday")
    reason = F.when(b < F.lit(EARLIEST_BIRTHDAY), F.lit(BIRTHDAY_TOO_EARLY)).when(
        b > F.lit(as_of), F.lit(BIRTHDAY_IN_FUTURE))
    return findings_from_rules(customers, "customer_key", [(reason.isNotNull(), "Birthday", date_text(b), reason)])


def cost_reason(text: F.Column) -> F.Column:
    return F.when(text.contains("("), F.lit(COST_NEGATIVE)).when(text.isNull(), F.lit(COST_NULL)) \
        .otherwise(F.lit(COST_UNKNOWN))


def product_findings(products: DataFrame) -> DataFrame:
    """Products whose unit cost text does not parse as money (the price is not checked)."""
    cost = F.col("unit_cost_usd")
    return findings_from_rules(products, "product_key",
                               [(~money_text_is_valid(cost), "UnitCostUSD", cost, cost_reason(cost))])


def quarantine_table(findings: DataFrame, key_name: str, as_of: dt.date) -> DataFrame:
    """Findings numbered 1..N with the load date, as one run appends them to an empty table."""
    numbered = number_findings(findings.select("business_key", *FINDING_COLUMNS))
    return numbered.select("quarantine_id", F.col("business_key").alias(key_name), *FINDING_COLUMNS,
                           stamp(as_of).alias("load_date"))


def quarantine_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer quarantine after one run: impossible birthdays with their reason."""
    return quarantine_table(customer_findings(BronzeInputs(spark, source_dir).customers, DEFAULT_AS_OF),
                            "customer_key", DEFAULT_AS_OF)


def quarantine_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product quarantine after one run: unit costs that do not parse."""
    return quarantine_table(product_findings(BronzeInputs(spark, source_dir).products), "product_key",
                            DEFAULT_AS_OF)


def quarantine_review(customers_q: DataFrame, products_q: DataFrame) -> DataFrame:
    """Both quarantine tables in one list for review."""
    cols = ["quarantine_id", "business_key", *FINDING_COLUMNS, "load_date"]
    return (customers_q.withColumnRenamed("customer_key", "business_key").select(F.lit("Customers").alias("entity"), *cols)
            .unionByName(products_q.withColumnRenamed("product_key", "business_key")
                         .select(F.lit("Products").alias("entity"), *cols)))


def quarantine_review_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quarantined customer and product row in one table."""
    return quarantine_review(quarantine_customers_query(spark, source_dir),
                             quarantine_products_query(spark, source_dir))


def quarantine_append_dedup_query(spark: SparkSession, source_dir: str,
                                  runs: tuple[dt.date, ...] = (DEFAULT_AS_OF, dt.date(2025, 2, 1))) -> DataFrame:
    """Both quarantine tables after the silver load ran on each date of ``runs`` over the same data.

    A rerun appends only findings not yet recorded, so the tables do not grow
    with every run.
    """
    bronze = BronzeInputs(spark, source_dir)
    customers, products = bronze.customers, bronze.products
    tables = {}
    for entity, finder in (("Customers", lambda d: customer_findings(customers, d)),
                           ("Products", lambda d: product_findings(products))):
        table = None
        for as_of in runs:
            appended = append_findings(table, finder(as_of), as_of)
            table = appended if table is None else table.unionByName(appended)
        tables[entity] = table
    return (tables["Customers"].select(F.lit("Customers").alias("entity"), *QUARANTINE_COLUMNS)
            .unionByName(tables["Products"].select(F.lit("Products").alias("entity"), *QUARANTINE_COLUMNS)))


# ---------------------------------------------------------------------------
# Corrected rules: every dropped row is recorded
# ---------------------------------------------------------------------------


def corrected_findings(bronze: BronzeInputs, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One finding per failed validity rule of customers, products, categories and subcategories."""
    b = F.col("birthday")
    customers = findings_from_rules(bronze.customers, "customer_key", [
        (b.isNull(), "Birthday", date_text(b), F.lit(BIRTHDAY_MISSING)),
        (b < F.lit(EARLIEST_BIRTHDAY), "Birthday", date_text(b), F.lit(BIRTHDAY_BEFORE_1920)),
        (b > F.lit(as_of), "Birthday", date_text(b), F.lit(BIRTHDAY_IN_FUTURE)),
    ])
    product_rules = []
    for column, field in (("unit_cost_usd", "UnitCostUSD"), ("unit_price_usd", "UnitPriceUSD")):
        text = F.col(column)
        product_rules.append((~money_text_is_valid(text), field, text, cost_reason(text)))
        product_rules.append((F.coalesce(parse_money(text) < 0, F.lit(False)), field, text, F.lit(NEGATIVE_AMOUNT)))
    products = findings_from_rules(bronze.products, "product_key", product_rules)
    m = F.col("category_manager")
    categories = findings_from_rules(bronze.categories, "category_key", [
        (F.col("category_name").isNull(), "CategoryName", F.col("category_name"), F.lit(MISSING_VALUE)),
        (F.col("category_type").isNull(), "CategoryType", F.col("category_type"), F.lit(MISSING_VALUE)),
        (m.isNull() | m.rlike("[0-9]"), "CategoryManager", m, F.lit(INVALID_MANAGER)),
    ])
    subcategories = findings_from_rules(bronze.subcategories, "subcategory_key", [
        (F.col("created_date").isNull() & F.col("updated_date").isNull(), "CreatedDate",
         date_text("created_date"), F.lit(MISSING_DATES)),
    ])
    parts = [("Customers", customers), ("Products", products), ("Categories", categories),
             ("Subcategories", subcategories)]
    out = None
    for entity, df in parts:
        tagged = df.select(F.lit(entity).alias("entity"), F.col("business_key").cast("bigint").alias("business_key"),
                           *FINDING_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def quarantine_corrected_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings of the corrected rules, identical findings kept once."""
    return corrected_findings(BronzeInputs(spark, source_dir)).distinct()


# ---------------------------------------------------------------------------
# Tracing facts that did not resolve
# ---------------------------------------------------------------------------


def orphan_fact_trace(model: StarSchema) -> DataFrame:
    """Facts with an unresolved product or customer, their business key, and whether quarantine explains it."""
    facts = model.fact_sales(keep_business_keys=True)
    product = facts.filter(F.col("product_key").isNull()).select(
        "row_key", F.lit("product").alias("dimension"), F.col("_sale_product_key").alias("business_key"))
    customer = facts.filter(F.col("customer_key").isNull()).select(
        "row_key", F.lit("customer").alias("dimension"), F.col("_sale_customer_key").alias("business_key"))
    bronze = model.bronze
    q_products = product_findings(bronze.products).select(
        F.col("business_key").alias("_qk")).distinct().withColumn("_dimension", F.lit("product"))
    q_customers = customer_findings(bronze.customers, model.as_of).select(
        F.col("business_key").alias("_qk")).distinct().withColumn("_dimension", F.lit("customer"))
    quarantined = q_products.unionByName(q_customers)
    found = product.unionByName(customer).distinct()
    joined = found.join(quarantined,
                        (found["dimension"] == F.col("_dimension")) & (found["business_key"] == F.col("_qk")), "left")
    return joined.select("row_key", "dimension", "business_key", F.col("_qk").isNotNull().alias("quarantined"))


def orphan_fact_trace_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unresolved facts traced to their business keys and the quarantine."""
    return orphan_fact_trace(StarSchema(spark, source_dir))
