"""Sales reports over the gold star schema.

Reports that need dimension attributes read them from the point-in-time fact's
wide form, which carries the attributes of the dimension rows its surrogate keys
point to; no report joins the fact back to a dimension. Sums are decimal(38,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import norm_code
from tillhouse.operators.joins import checkpointed
from tillhouse.plans.gold import StarSchema
from tillhouse.plans.silver import BronzeInputs

MONEY = "decimal(38,2)"


def _sum_money(col: str) -> F.Column:
    return F.sum(F.col(col)).cast(MONEY)


def _month(col: str = "order_date") -> F.Column:
    return F.trunc(F.col(col), "month")


def customer_behavior(wide: DataFrame) -> DataFrame:
    """Orders, lines, units, spend and first and last order date per business customer."""
    facts = wide.filter(F.col("customer_key").isNotNull())
    return facts.groupBy(F.col("customer_business_key").alias("customer_key")).agg(
        F.countDistinct("order_number").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        _sum_money("product_price_usd").alias("spend_usd"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def product_performance(wide: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin by category and price band."""
    facts = wide.filter(F.col("product_key").isNotNull())
    return facts.groupBy("category_name", "price_band").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        _sum_money("product_price_usd").alias("revenue_usd"), _sum_money("product_cost_usd").alias("cost_usd"),
        _sum_money("product_gross_margin_usd").alias("margin_usd"))


def sales_trends(wide: DataFrame) -> DataFrame:
    """Monthly revenue by store country with the change on the previous calendar month.

    The window runs per country over its months: one row per month, bounded by
    the calendar, not by the sales volume.
    """
    facts = wide.filter(F.col("store_key").isNotNull())
    monthly = facts.groupBy(_month().alias("month"), "store_country").agg(
        F.coalesce(_sum_money("product_price_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd"))
    w = Window.partitionBy("store_country").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue_usd").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month"), -1), prev_rev)
    out = monthly.withColumn("prev_revenue_usd", prev.cast(MONEY))
    return out.select("month", "store_country", "revenue_usd", "prev_revenue_usd",
                      (F.col("revenue_usd") - F.col("prev_revenue_usd")).cast(MONEY).alias("change_usd"))


def revenue_forecast(trends: DataFrame, years: tuple[int, ...] = (2024, 2025), months: int = 36) -> DataFrame:
    """Monthly revenue per store country in each of ``years``, forecast from the ``months`` before that year.

    A straight line is fitted to a country's monthly revenue and carried on, never below zero.
    Months without sales count as zero from the country's first sale on. All years but the last
    also have the actual revenue, so the forecast can be judged against repeating the year
    before (``last_year_usd``). ``trends`` has one row per month and country, so all this is small.
    """
    trends = checkpointed(trends.select("month", "store_country", "revenue_usd"))

    def revenue(rows: DataFrame, month: F.Column) -> DataFrame:
        past = trends.select(F.col("month").alias("_month"), F.col("store_country").alias("_country"),
                             F.col("revenue_usd").alias("_revenue"))
        return rows.join(past, (month == F.col("_month")) & F.col("store_country").eqNullSafe(F.col("_country")), "left") \
            .withColumn("_revenue", F.coalesce("_revenue", F.lit(0).cast(MONEY))).drop("_month", "_country")

    month = F.expr("interval 1 month")
    start = F.make_date("year", F.lit(1), F.lit(1))
    countries = trends.groupBy("store_country").agg(F.min("month").alias("first")).filter(F.year("first") < min(years)).select(
        "store_country", "first", F.explode(F.array(*[F.lit(y) for y in years])).alias("year")).withColumn("start", start)
    history = revenue(countries.withColumn("month", F.explode(F.sequence(
        F.greatest("first", F.add_months("start", -months)), F.add_months("start", -1), month))), F.col("month"))
    # Sums of whole numbers and decimals are exact, so the line does not depend on the order of the rows.
    x = F.months_between("month", "start").cast("int")
    sums = history.withColumn("x", x).groupBy("store_country", "year", "start").agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum("_revenue").cast("double").alias("sy"), F.sum(F.col("_revenue") * F.col("x")).cast("double").alias("sxy"))
    spread = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(spread > 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread).otherwise(0.0)
    lines = sums.withColumn("slope", slope).withColumn("level", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = lines.withColumn("month", F.explode(F.sequence("start", F.add_months("start", 11), month)))
    forecast = F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * (F.month("month") - 1))
    ahead = ahead.select("month", "store_country", "year", F.round(forecast, 2).cast(MONEY).alias("forecast_usd"))
    ahead = revenue(ahead, F.col("month")).withColumn(
        "actual_usd", F.when(F.col("year") < max(years), F.col("_revenue"))).drop("_revenue")
    return revenue(ahead, F.add_months("month", -12)).select(
        "month", "store_country", "actual_usd", F.col("_revenue").alias("last_year_usd"), "forecast_usd")


def net_returns(wide: DataFrame) -> DataFrame:
    """Revenue, cost and net return per year and store (sales carry no returns, so this is profit)."""
    facts = wide.filter(F.col("store_key").isNotNull() & F.col("product_key").isNotNull())
    agg = facts.groupBy(F.year("order_date").alias("year"), F.col("store_business_key").alias("store_key")).agg(
        F.coalesce(_sum_money("product_price_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd"),
        F.coalesce(_sum_money("product_cost_usd"), F.lit(0).cast(MONEY)).alias("cost_usd"))
    return agg.withColumn("net_usd", (F.col("revenue_usd") - F.col("cost_usd")).cast(MONEY))


def daily_sales_by_currency(wide: DataFrame) -> DataFrame:
    """Daily lines and revenue in US dollars and local currency per settlement currency."""
    facts = wide.filter(F.col("exchange_key").isNotNull())
    return facts.groupBy("order_date", "exchange_currency").agg(
        F.count(F.lit(1)).alias("lines"), _sum_money("product_price_usd").alias("revenue_usd"),
        _sum_money("product_price_local_currency").alias("revenue_local"))


def store_monthly_ranking(wide: DataFrame, top: int = 3) -> DataFrame:
    """The top stores by monthly revenue within each country (ties by store key)."""
    facts = wide.filter(F.col("store_key").isNotNull())
    monthly = facts.groupBy(_month().alias("month"), "store_country",
                            F.col("store_business_key").alias("store_key")).agg(
        F.coalesce(_sum_money("product_price_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd"))
    w = Window.partitionBy("month", "store_country").orderBy(F.desc("revenue_usd"), F.asc("store_key"))
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("month", "store_country", "rank", "store_key", "revenue_usd")


def top_products_by_margin(wide: DataFrame, top: int = 5) -> DataFrame:
    """The products with the highest total gross margin in each category."""
    facts = wide.filter(F.col("product_key").isNotNull())
    per_product = facts.groupBy("category_name", F.col("product_business_key").alias("product_key")).agg(
        F.min("product_name").alias("product_name"),
        _sum_money("product_gross_margin_usd").alias("margin_usd"), F.sum("quantity").cast("bigint").alias("units"))
    per_product = per_product.filter(F.col("margin_usd").isNotNull())
    w = Window.partitionBy("category_name").orderBy(F.desc("margin_usd"), F.asc("product_key"))
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "category_name", "rank", "product_key", "product_name", "margin_usd", "units")


def customer_cohort_retention(wide: DataFrame) -> DataFrame:
    """Customers grouped by first-purchase month, counted per following month in which they buy.

    Every cohort customer buys in month 0, so the cohort size is the month-0
    count. Both windows run over per-customer months or per-cohort months,
    which the calendar bounds.
    """
    active = wide.filter(F.col("customer_key").isNotNull()).select(
        F.col("customer_business_key").alias("ck"), _month().alias("m")).distinct()
    with_cohort = active.withColumn("cohort_month", F.min("m").over(Window.partitionBy("ck")))
    months_since = F.months_between(F.col("m"), F.col("cohort_month")).cast("int")
    counts = with_cohort.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def customer_geography_sales(wide: DataFrame) -> DataFrame:
    """Customers, lines and revenue by the country and continent valid at each order."""
    facts = wide.filter(F.col("customer_key").isNotNull())
    return facts.groupBy("customer_country", "customer_continent").agg(
        F.countDistinct("customer_business_key").alias("customers"), F.count(F.lit(1)).alias("lines"),
        _sum_money("product_price_usd").alias("revenue_usd"))


def category_seasonality(wide: DataFrame) -> DataFrame:
    """Each category's units per month of the year and their share of the category's units."""
    facts = wide.filter(F.col("product_key").isNotNull())
    monthly = facts.groupBy("category_name", "is_seasonal", F.month("order_date").alias("month_of_year")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    # At most twelve rows per category: the window is bounded by the calendar.
    total = F.sum("units").over(Window.partitionBy("category_name", "is_seasonal"))
    share = F.when(total != 0, F.col("units") / total)
    return monthly.withColumn("share", share.cast("double"))


def approx_order_value_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile order value per store country from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group (relative rank error
    about 1/accuracy) instead of sorting every order.
    """
    facts = wide.filter(F.col("product_price_usd").isNotNull() & F.col("order_number").isNotNull()
                        & F.col("store_key").isNotNull())
    orders = facts.groupBy("store_country", "order_number").agg(
        F.sum("product_price_usd").cast("double").alias("order_value"))
    return orders.groupBy("store_country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("order_value", 0.5, accuracy).alias("p50_usd"),
        F.percentile_approx("order_value", 0.9, accuracy).alias("p90_usd"))


def fact_sales_asof_rate(model: StarSchema) -> DataFrame:
    """Each sale converted with the latest rate published on or before its order date.

    Rates are bounded (dates x currencies), so per currency they are expanded to
    one row per calendar day carrying the latest rate so far, and the sales join
    that table on (currency, day) as an equi-join.
    """
    sales = model.silver_sales
    rates = model.dim_exchangerates.filter(F.col("exchange_value").isNotNull())
    best_per_day = rates.groupBy(norm_code("exchange_currency").alias("_cur"), F.col("exchange_date").alias("_d")).agg(
        F.min(F.struct("exchange_surrogate_key", "exchange_value")).alias("_r"))
    bounds = sales.agg(F.max("order_date").alias("hi")).first()["hi"]
    per_cur = best_per_day.withColumn("_next", F.lead("_d").over(Window.partitionBy("_cur").orderBy("_d")))
    last_day = F.lit(bounds) if bounds is not None else F.col("_d")
    filled = per_cur.select(
        "_cur", F.col("_d").alias("exchange_date_used"), F.col("_r.exchange_value").alias("exchange_value"),
        F.explode(F.sequence(F.col("_d"), F.coalesce(F.date_sub(F.col("_next"), 1),
                                                     F.greatest(last_day, F.col("_d"))))).alias("_day"))
    filled = checkpointed(filled)
    prod = model._product_pick().select("_p_key", "unit_price_usd")
    joined = (sales.join(checkpointed(prod), sales["product_key"] == F.col("_p_key"), "left")
              .join(filled, (norm_code(sales["currency_code"]) == F.col("_cur")) & (sales["order_date"] == F.col("_day")),
                    "left"))
    from tillhouse.plans.gold import local_amount
    return joined.select("row_key", "order_date", "currency_code", "exchange_date_used", "exchange_value",
                         local_amount(F.col("unit_price_usd"), F.col("quantity"), F.col("exchange_value"))
                         .alias("product_price_local_currency"))


def store_area_productivity(wide: DataFrame) -> DataFrame:
    """Yearly revenue per square metre of each physical store (stores with a positive area)."""
    facts = wide.filter(F.col("store_key").isNotNull() & F.col("product_key").isNotNull()
                        & (F.col("store_square_meters") > 0))
    yearly = facts.groupBy(F.year("order_date").alias("year"), F.col("store_business_key").alias("store_key"),
                           "store_country", F.col("store_square_meters").alias("square_meters")).agg(
        F.coalesce(_sum_money("product_price_usd"), F.lit(0).cast(MONEY)).alias("revenue_usd"))
    return yearly.withColumn("revenue_per_square_meter",
                             F.col("revenue_usd").cast("double") / F.col("square_meters"))


def currency_rate_gaps(rates: DataFrame) -> DataFrame:
    """Runs of consecutive days without a usable rate, per currency, between its first and last rate.

    A day has a rate when some row of the currency on that date has a value. The
    window runs per currency over its distinct rate days, bounded by the calendar.
    """
    days = rates.filter(F.col("exchange").isNotNull()).select("currency", "rate_date").distinct()
    nxt = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = days.withColumn("_next", nxt).filter(F.datediff("_next", "rate_date") > 1)
    return spans.select("currency", F.date_add("rate_date", 1).alias("gap_start"),
                        F.date_sub("_next", 1).alias("gap_end"),
                        (F.datediff("_next", "rate_date") - 1).alias("missing_days"))


# ---------------------------------------------------------------------------
# Reports over silver sales and rates only
# ---------------------------------------------------------------------------


def missing_rate_lines(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales lines with no rate row for their currency and order date, by currency and month."""
    present = rates.select(norm_code("currency").alias("_cur"), F.col("rate_date").alias("_d")).distinct()
    missing = sales.join(present, (norm_code(sales["currency_code"]) == F.col("_cur"))
                         & (sales["order_date"] == F.col("_d")), "left_anti")
    return missing.groupBy(norm_code("currency_code").alias("currency"), _month().alias("month")).agg(
        F.count(F.lit(1)).alias("lines"))


def online_delivery_lead_time(sales: DataFrame, online_store: int = 0) -> DataFrame:
    """Days from order to delivery for online sales per month, early deliveries counted."""
    online = sales.filter((F.col("store_key") == online_store) & F.col("order_date").isNotNull()
                          & F.col("delivery_date").isNotNull())
    days = F.datediff("delivery_date", "order_date")
    return online.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg(days).alias("avg_days"), F.max(days).cast("int").alias("max_days"),
        F.count(F.when(days < 0, 1)).alias("early_lines"))


def exchange_rate_monthly_stats(rates: DataFrame) -> DataFrame:
    """Coverage, range, mean and first and last rate per currency and month."""
    distinct = rates.filter(F.col("exchange").isNotNull()).select("rate_date", "currency", "exchange").distinct()
    return distinct.groupBy("currency", _month("rate_date").alias("month")).agg(
        F.countDistinct("rate_date").alias("days"), F.min("exchange").alias("min_rate"),
        F.max("exchange").alias("max_rate"), F.avg(F.col("exchange").cast("double")).alias("avg_rate"),
        F.min(F.struct("rate_date", "exchange")).getField("exchange").alias("first_rate"),
        F.max(F.struct("rate_date", (-F.col("exchange")).alias("neg"))).getField("neg").alias("_neg_last"),
    ).withColumn("last_rate", (-F.col("_neg_last")).cast("decimal(10,4)")).drop("_neg_last")


def order_basket_summary(sales: DataFrame, online_store: int = 0) -> DataFrame:
    """Orders, lines and units per order by channel (online or store) and year."""
    rows = sales.filter(F.col("order_number").isNotNull())
    channel = F.when(F.col("store_key") == online_store, "online").otherwise("store")
    agg = rows.groupBy(channel.alias("channel"), F.year("order_date").alias("year")).agg(
        F.countDistinct("order_number").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    return agg.withColumn("lines_per_order", F.col("lines") / F.col("orders")) \
        .withColumn("units_per_order", F.col("units") / F.col("orders"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products found in one order: how often, and how much more often than chance (lift).

    An order's products are gathered in its own row, so pairs are made without a join of the
    sales with themselves. Only counts per product and pair go on from there.
    """
    baskets = checkpointed(sales.filter(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.collect_set("product_key").alias("products")))
    orders = baskets.count()
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    pairs = baskets.select(F.explode("products").alias("product_a"), "products").select(
        "product_a", F.explode("products").alias("product_b")).filter("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per month estimated with HyperLogLog++ (mergeable, fixed memory)."""
    rows = sales.filter(F.col("customer_key").isNotNull())
    return rows.groupBy(_month().alias("month")).agg(
        F.approx_count_distinct("customer_key", rsd).alias("customers"), F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables
# ---------------------------------------------------------------------------


def _wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).fact_wide


def _without_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return StarSchema(spark, source_dir).fact_without_customers


def customer_behavior_query(spark, source_dir):
    """Per customer: orders, lines, units, spend, first and last order date."""
    return customer_behavior(_wide(spark, source_dir))


def product_performance_query(spark, source_dir):
    """Units, revenue, cost and margin by category and price band."""
    return product_performance(_without_customers(spark, source_dir))


def sales_trends_query(spark, source_dir):
    """Monthly revenue by store country with the month-on-month change."""
    return sales_trends(_without_customers(spark, source_dir))


def revenue_forecast_query(spark, source_dir):
    """Monthly revenue per store country for the coming year, with the year before as a test."""
    return revenue_forecast(sales_trends_query(spark, source_dir))


def net_returns_query(spark, source_dir):
    """Revenue, cost and profit per year and store."""
    return net_returns(_without_customers(spark, source_dir))


def daily_sales_by_currency_query(spark, source_dir):
    """Daily sales per settlement currency in dollars and local currency."""
    return daily_sales_by_currency(_without_customers(spark, source_dir))


def store_monthly_ranking_query(spark, source_dir):
    """Top three stores by monthly revenue within each country."""
    return store_monthly_ranking(_without_customers(spark, source_dir))


def top_products_by_margin_query(spark, source_dir):
    """Top five products by total gross margin in each category."""
    return top_products_by_margin(_without_customers(spark, source_dir))


def customer_cohort_retention_query(spark, source_dir):
    """Customers by first-purchase month and the months in which they buy again."""
    return customer_cohort_retention(_wide(spark, source_dir))


def customer_geography_sales_query(spark, source_dir):
    """Customers, lines and revenue by customer country and continent at order time."""
    return customer_geography_sales(_wide(spark, source_dir))


def category_seasonality_query(spark, source_dir):
    """Each category's units across the months of the year."""
    return category_seasonality(_without_customers(spark, source_dir))


def approx_order_value_quantiles_query(spark, source_dir):
    """Approximate median and 90th percentile order value per store country."""
    return approx_order_value_quantiles(_without_customers(spark, source_dir))


def fact_sales_asof_rate_query(spark, source_dir):
    """Sales converted with the latest rate on or before the order date."""
    return fact_sales_asof_rate(StarSchema(spark, source_dir))


def missing_rate_lines_query(spark, source_dir):
    """Sales lines lacking a rate for their currency and date, by currency and month."""
    b = BronzeInputs(spark, source_dir)
    return missing_rate_lines(b.sales, b.rates)


def online_delivery_lead_time_query(spark, source_dir):
    """Order-to-delivery days of online sales per month."""
    return online_delivery_lead_time(BronzeInputs(spark, source_dir).sales)


def exchange_rate_monthly_stats_query(spark, source_dir):
    """Monthly coverage and statistics of each currency's daily rates."""
    return exchange_rate_monthly_stats(BronzeInputs(spark, source_dir).rates)


def order_basket_summary_query(spark, source_dir):
    """Basket size of online and in-store orders per year."""
    return order_basket_summary(BronzeInputs(spark, source_dir).sales)


def approx_distinct_customers_monthly_query(spark, source_dir):
    """Estimated distinct buying customers per month."""
    return approx_distinct_customers_monthly(BronzeInputs(spark, source_dir).sales)


def products_bought_together_query(spark, source_dir):
    """Products bought in the same order, with their lift."""
    return products_bought_together(BronzeInputs(spark, source_dir).sales)


def store_area_productivity_query(spark, source_dir):
    """Yearly revenue per square metre of each physical store."""
    return store_area_productivity(_without_customers(spark, source_dir))


def currency_rate_gaps_query(spark, source_dir):
    """Runs of days without a usable exchange rate, per currency."""
    return currency_rate_gaps(BronzeInputs(spark, source_dir).rates)
