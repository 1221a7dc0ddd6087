"""Customers over time and by value: moves, repeated keys and purchase scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.rules import whole_value_match
from tillhouse.functions.text import fold_text
from tillhouse.operators.dedup import first_per_group
from tillhouse.operators.joins import checkpointed
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ordering import By, asc
from tillhouse.operators.quality import rows_with_duplicate_keys
from tillhouse.plans.bronze import customer_scd2_load_query
from tillhouse.plans.reports import customer_behavior_query
from tillhouse.plans.silver import COUNTRY_VALUES
from tillhouse.schemas import CUSTOMER_COLUMNS

COUNTRIES = [*COUNTRY_VALUES, (["aus", "australia"], "Australia")]


def customer_change_churn(history: DataFrame) -> DataFrame:
    """Customers per month whose address changed, and those of them who moved country.

    Each version is compared with the customer's previous one. Spelling (case, spaces, accents,
    hyphens, country aliases) makes no move, nor does a value that was or becomes missing.
    """
    real = history.filter(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date"))).select(*CUSTOMER_COLUMNS)
    versions = first_per_group(real, ["customer_key", "start_date"], [By("is_active", descending=True)])
    plain = {"city": fold_text("city"), "state": fold_text("state"), "zip_code": F.col("zip_code"),
             "country": whole_value_match("country", COUNTRIES, F.col("country"))}
    plain = {c: F.lower(F.trim(value)) for c, value in plain.items()}
    in_order = Window.partitionBy("customer_key").orderBy("start_date")

    def changed(c: str) -> Column:
        before = F.lag(c).over(in_order)
        return F.coalesce((F.col(c) != "") & (before != "") & (F.col(c) != before), F.lit(False))

    moves = versions.select("customer_key", "start_date", *[value.alias(c) for c, value in plain.items()]).select(
        "customer_key", F.trunc("start_date", "month").alias("month"), changed("country").alias("country"),
        (changed("city") | changed("state") | changed("zip_code") | changed("country")).alias("address")).filter("address")
    return moves.groupBy("month", "customer_key").agg(F.bool_or("country").alias("country")).groupBy("month").agg(
        F.count("*").alias("changed_address"), F.count_if("country").alias("moved_country"))


def customer_change_churn_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who changed address, and country, per month."""
    return customer_change_churn(customer_scd2_load_query(spark, source_dir))


def customer_repeated_key_rows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of customers who have more than one, to compare them side by side."""
    history = checkpointed(customer_scd2_load_query(spark, source_dir))
    return rows_with_duplicate_keys(history, ["customer_key"]).select(*CUSTOMER_COLUMNS)


def fifths(rows: DataFrame, column: str) -> Column:
    """A score from 1 to 5: one more than the whole fifths of the rows with a smaller value. NULL is smallest.

    A row reaches the next score where its value lies above that of the row at the edge of a
    fifth, so only the four values at the edges are brought to the driver.
    """
    ranked = number_rows(rows.select(column), asc(column), "place")
    n = ranked.count()
    edges = ranked.filter(F.col("place").isin([-(-n * k // 5) for k in range(1, 5)])).collect()
    places = {r["place"]: r[column] for r in edges}
    score = F.lit(1)
    for k in range(1, 5) if n else ():
        edge = places[-(-n * k // 5)]
        above = F.col(column).isNotNull() if edge is None else F.coalesce(F.col(column) > F.lit(edge), F.lit(False))
        score = score + above.cast("int")
    return score


def customer_value_segments(behavior: DataFrame) -> DataFrame:
    """Each customer's scores for how recently, how often and for how much they bought (5 is best)."""
    behavior = checkpointed(behavior.select("customer_key", "last_order_date", "orders", "spend_usd"))
    return behavior.select("*", fifths(behavior, "last_order_date").alias("recency_score"),
                           fifths(behavior, "orders").alias("frequency_score"),
                           fifths(behavior, "spend_usd").alias("spend_score"))


def customer_value_segments_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every customer."""
    return customer_value_segments(customer_behavior_query(spark, source_dir))
