"""The sketch-based reports against exact computations on the landed tables."""

import math

from pyspark.sql import functions as F

from tillhouse.plans.gold import StarSchema
from tillhouse.plans.reports import approx_distinct_customers_monthly_query, approx_order_value_quantiles


def test_distinct_customers_within_five_percent(spark, smallest):
    est = {r["month"]: (r["customers"], r["lines"]) for r in
           approx_distinct_customers_monthly_query(spark, smallest).collect()}
    sales = StarSchema(spark, smallest).silver_sales.filter(F.col("customer_key").isNotNull())
    exact = sales.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.countDistinct("customer_key").alias("c"), F.count(F.lit(1)).alias("n")).collect()
    assert set(est) == {r["m"] for r in exact}
    for r in exact:
        customers, lines = est[r["m"]]
        assert lines == r["n"]
        assert abs(customers - r["c"]) <= 0.05 * r["c"]


def test_order_value_quantiles_within_one_percent_of_rank(spark, smallest):
    wide = StarSchema(spark, smallest).fact_wide
    got = {r["store_country"]: r for r in approx_order_value_quantiles(wide).collect()}
    facts = wide.filter(F.col("product_price_usd").isNotNull() & F.col("order_number").isNotNull()
                        & F.col("store_key").isNotNull())
    orders = facts.groupBy("store_country", "order_number").agg(
        F.sum("product_price_usd").cast("double").alias("v")).collect()
    by_country = {}
    for r in orders:
        by_country.setdefault(r["store_country"], []).append(r["v"])
    assert set(got) == set(by_country)
    for country, values in by_country.items():
        values.sort()
        n = len(values)
        assert got[country]["orders"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50_usd"), (0.9, "p90_usd")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got[country][col], rel_tol=1e-9)]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
