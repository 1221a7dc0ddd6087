"""Sales lines followed from the landed extracts to gold: what became of each, and what it is worth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import norm_code
from tillhouse.plans import bronze as B
from tillhouse.plans.gold import StarSchema
from tillhouse.plans.runs import new_warehouse
from tillhouse.schemas import SALES_EXTRACT_COLUMNS
from tillhouse.sources.landed import Landed

MONEY = "decimal(38,2)"


def _money_sum(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


# ---------------------------------------------------------------------------
# Reconciliation: one outcome for every landed line
# ---------------------------------------------------------------------------


def sales_reconciliation(extract: DataFrame, star: StarSchema) -> DataFrame:
    """Lines, units and dollar revenue per order month and outcome; every landed line counts once.

    Lines that the high-water-mark load appends are ``complete``, or lack a product, customer,
    store or rate in gold. Of the others, those without a row key have ``no key``, those whose
    key is loaded anyway are a ``repeat``, and the rest are ``lost``.
    """
    loaded = star.fact_wide.select(
        "order_date", "quantity", F.col("product_price_usd").alias("revenue"),
        F.when(F.col("product_key").isNull(), "no product").when(F.col("customer_key").isNull(), "no customer")
        .when(F.col("store_key").isNull(), "no store").when(F.col("exchange_key").isNull(), "no rate")
        .otherwise("complete").alias("outcome"))
    plan = B.plan_sales_append(extract)
    keys = plan.appended.filter("row_key is not null").select("row_key").distinct().withColumn("held", F.lit(True))
    prices = star.silver_products.select("product_key", "unit_price_usd")
    others = plan.lines.filter(~F.col("_appended")).join(keys, "row_key", "left").join(prices, "product_key", "left").select(
        "order_date", "quantity", (F.col("unit_price_usd") * F.col("quantity")).alias("revenue"),
        F.when(F.col("row_key").isNull(), "no key").when(F.col("held"), "repeat").otherwise("lost").alias("outcome"))
    return loaded.unionByName(others).groupBy(F.trunc("order_date", "month").alias("month"), "outcome").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        _money_sum(F.col("revenue")).alias("revenue_usd"))


def sales_reconciliation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every landed sales line, with the revenue at stake."""
    return sales_reconciliation(Landed(spark, source_dir).pos_sales_extract, StarSchema(spark, source_dir))


# ---------------------------------------------------------------------------
# What late lines are worth
# ---------------------------------------------------------------------------


def late_line_rate_effect(first_seen: DataFrame, star: StarSchema) -> DataFrame:
    """Local-currency revenue per order month and currency, and the part the high-water-mark load loses.

    ``first_seen`` has each row key once. Currencies are never added up. Lines without a price,
    quantity or rate have no local amount; the lost ones among them are counted.
    """
    kept = star.silver_sales.filter("row_key is not null").select("row_key").distinct().withColumn("kept", F.lit(True))
    prices = star._product_pick().select("_p_key", "unit_price_usd")
    rates = star._rate_pick().select("_r_cur", "_r_date", "exchange_value")
    currency = norm_code("currency_code")
    valued = first_seen.join(kept, "row_key", "left").join(prices, F.col("product_key") == F.col("_p_key"), "left").join(
        rates, (currency == F.col("_r_cur")) & (F.col("order_date") == F.col("_r_date")), "left").select(
        F.trunc("order_date", "month").alias("month"), currency.alias("currency"), F.col("kept").isNull().alias("lost"),
        F.round(F.col("unit_price_usd") * F.col("quantity") * F.col("exchange_value"), 2).alias("amount"))
    return valued.groupBy("month", "currency").agg(
        _money_sum(F.col("amount")).alias("first_seen_local"),
        _money_sum(F.when(F.col("lost"), F.col("amount"))).alias("lost_local"),
        F.count_if("lost").alias("lost_lines"),
        F.count_if(F.col("lost") & F.col("amount").isNull()).alias("lost_unvalued_lines"))


def late_line_rate_effect_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local revenue that dropping late sales lines costs each month, by currency."""
    return late_line_rate_effect(B.sales_incremental_anti_join_query(spark, source_dir), StarSchema(spark, source_dir))


# ---------------------------------------------------------------------------
# Every version of every order line
# ---------------------------------------------------------------------------

_LINE = ["order_number", "line_item"]
_VALUES = [c for c in SALES_EXTRACT_COLUMNS if c not in _LINE]


def line_versions(deliveries: DataFrame) -> DataFrame:
    """Versions of each order line from delivered lines (the extract's columns), in landing order.

    Of lines repeated in one delivery the one with the smallest quantity counts, then by the
    other columns. A delivery opens a version where it brings a new line or changes a value.
    Lines without an order number or item are left out.
    """
    at = ["landed_at", "extract_file"]
    ties = ["quantity", *(c for c in _VALUES if c != "quantity")]
    picked = deliveries.filter("order_number is not null and line_item is not null").groupBy(*_LINE, *at).agg(
        F.min(F.struct(*ties)).alias("now"))
    in_order = Window.partitionBy(*_LINE).orderBy(*at)
    opened = picked.withColumn("before", F.lag("now").over(in_order)).filter(~F.col("now").eqNullSafe(F.col("before")))
    return opened.select(
        *_LINE, F.row_number().over(in_order).alias("version"), *[F.col(f"now.{c}").alias(c) for c in _VALUES],
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"), "extract_file")


def load_line_history(warehouse, extract: DataFrame) -> DataFrame:
    """Bring ``silver.sales_line_history`` up to date with the deliveries in ``extract``; returns the table.

    The versions held so far count as deliveries of their own, so deliveries that were applied
    before, or arrive out of order, add nothing twice.
    """
    columns = [*SALES_EXTRACT_COLUMNS, "landed_at", "extract_file"]
    lines = extract.select(*columns)
    if warehouse.exists("silver", "sales_line_history"):
        held = warehouse.read("silver", "sales_line_history").withColumnRenamed("valid_from", "landed_at")
        lines = held.select(*columns).unionByName(lines)
    warehouse.overwrite("silver", "sales_line_history", line_versions(lines))
    return warehouse.read("silver", "sales_line_history")


def sales_line_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every order line, with the time it was valid."""
    return load_line_history(new_warehouse(spark), Landed(spark, source_dir).pos_sales_extract).drop("extract_file")


# ---------------------------------------------------------------------------
# How reported months changed afterwards
# ---------------------------------------------------------------------------


def revenue_restatement(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue of each order month in the reports of later months, where they differ from the report before.

    The report of a month covers the versions valid when it ends. So a version counts from the
    month it became valid and is taken off in the month it stopped; no report is
    computed by itself. Lines without a price or quantity add no revenue.
    """
    valued = versions.join(products.select("product_key", "unit_price_usd"), "product_key", "left").select(
        F.trunc("order_date", "month").alias("order_month"), "valid_from", "valid_to",
        F.coalesce(F.col("quantity") * F.col("unit_price_usd"), F.lit(0)).cast(MONEY).alias("revenue"))

    def counted(since: str, sign: int) -> DataFrame:
        return valued.filter(F.col(since).isNotNull()).groupBy("order_month", F.to_date(F.date_trunc("month", since)).alias("report_month")).agg(
            (F.count("*") * sign).alias("lines"), (F.sum("revenue") * sign).cast(MONEY).alias("revenue"))

    changes = counted("valid_from", 1).unionByName(counted("valid_to", -1)).groupBy("order_month", "report_month").agg(
        F.sum("lines").alias("lines_change"), F.sum("revenue").cast(MONEY).alias("change_usd"))
    so_far = Window.partitionBy("order_month").orderBy("report_month")
    return changes.filter("lines_change <> 0 or change_usd <> 0").select(
        "order_month", "report_month", F.sum("lines_change").over(so_far).alias("lines"),
        F.sum("change_usd").over(so_far).cast(MONEY).alias("revenue_usd"), "lines_change", "change_usd")


def revenue_restatement_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's reported revenue changed afterwards through late and amended sales lines."""
    return revenue_restatement(line_versions(Landed(spark, source_dir).pos_sales_extract), StarSchema(spark, source_dir).silver_products)
