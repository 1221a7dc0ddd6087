"""Gold layer: a star schema of four dimensions and the sales fact.

Dimensions carry surrogate keys numbered 1..N in a fixed, total order, so a
rebuild over the same silver data gives the same keys. Each dimension is
materialised once (numbering checkpoints it), then joined to the sales. Adaptive
execution picks each join by the measured size of its sides and splits common keys.

Two facts are built:

* :func:`fact_sales` joins every matching dimension row, as the established
  views do, so a customer with several versions repeats their sales.
* :func:`fact_sales_point_in_time` yields exactly one row per sale, choosing
  the customer version valid on the order date. Versions are first turned into
  spans of dates that never overlap, so the sales need one join and no copy.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import norm_code, norm_text
from tillhouse.operators.joins import checkpointed, written
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ordering import By, asc
from tillhouse.plans import silver as S

DIM_PRODUCT_COLUMNS = [
    "product_surrogate_key", "product_key", "product_name", "brand", "color", "unit_cost_usd",
    "unit_price_usd", "gross_margin", "price_band", "category_key", "category_name", "category_manager",
    "category_type", "is_seasonal", "launch_year", "subcategory_key", "subcategory", "subcategory_manager",
    "target_market_segment", "avg_unit_price",
]
DIM_CUSTOMER_COLUMNS = [
    "customer_surrogate_key", "customer_key", "customer_gender", "customer_name", "customer_city",
    "customer_statecode", "customer_state", "customer_zipcode", "customer_country", "customer_continent",
    "customer_birthday", "customer_startdate", "customer_enddate", "customer_isactive",
]
DIM_RATE_COLUMNS = [
    "exchange_surrogate_key", "exchange_date", "exchange_currency", "exchange_value", "currency_name",
    "currency_symbol", "exchange_country",
]
DIM_STORE_COLUMNS = [
    "store_surrogate_key", "store_key", "store_country", "store_state", "square_meters", "store_opendate",
]
FACT_COLUMNS = [
    "row_key", "order_number", "line_item", "customer_key", "store_key", "product_key", "exchange_key",
    "order_date", "delivery_date", "quantity", "product_cost_usd", "product_price_usd",
    "product_gross_margin_usd", "country_currency", "product_cost_local_currency",
    "product_price_local_currency",
]

# Price bands by unit price: up to 75 Low, up to 275 Medium, otherwise (NULL too) High.
PRICE_BANDS = [(75, "Low"), (275, "Medium")]
PRICE_BAND_OTHERWISE = "High"


def price_band(price: Column) -> Column:
    expr = None
    for bound, label in PRICE_BANDS:
        cond = price <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(PRICE_BAND_OTHERWISE))


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def dim_products(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Product -> subcategory -> category; the category comes through the subcategory."""
    sub = subcategories.select(
        F.col("subcategory_key").alias("_sub_key"), F.col("category_key").alias("_sub_category_key"),
        "subcategory", "subcategory_manager", "target_market_segment", "avg_unit_price")
    cat = categories.select(
        F.col("category_key"), "category_name", "category_manager", "category_type", "is_seasonal", "launch_year")
    flat = (products.join(sub, products["subcategory_key"] == sub["_sub_key"], "left")
            .join(cat, F.col("_sub_category_key") == cat["category_key"], "left"))
    rows = flat.select(
        products["product_key"], "product_name", "brand", "color", "unit_cost_usd", "unit_price_usd",
        (F.col("unit_price_usd") - F.col("unit_cost_usd")).alias("gross_margin"),
        price_band(F.col("unit_price_usd")).alias("price_band"), cat["category_key"], "category_name",
        "category_manager", "category_type", "is_seasonal", "launch_year", products["subcategory_key"],
        "subcategory", "subcategory_manager", "target_market_segment", "avg_unit_price")
    return number_rows(rows, asc(*rows.columns), "product_surrogate_key")


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per silver customer version, renamed with a ``customer_`` prefix."""
    renames = {
        "customer_key": "customer_key", "gender": "customer_gender", "name": "customer_name",
        "city": "customer_city", "state_code": "customer_statecode", "state": "customer_state",
        "zip_code": "customer_zipcode", "country": "customer_country", "continent": "customer_continent",
        "birthday": "customer_birthday", "start_date": "customer_startdate", "end_date": "customer_enddate",
        "is_active": "customer_isactive",
    }
    rows = customers.select(*[F.col(src).alias(dst) for src, dst in renames.items()])
    first = ["customer_key", "customer_startdate", "customer_isactive"]
    order = asc(*first, *[c for c in rows.columns if c not in first])
    return number_rows(rows, order, "customer_surrogate_key")


def dim_exchangerates(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Daily rates with currency name, symbol and country (matched ignoring case and trailing spaces)."""
    cur = currencies.select(norm_code("iso_code").alias("_iso"), "currency_name", "currency_symbol",
                            F.col("country").alias("exchange_country"))
    joined = rates.join(checkpointed(cur), norm_code("currency") == F.col("_iso"), "left")
    rows = joined.select(F.col("rate_date").alias("exchange_date"), F.col("currency").alias("exchange_currency"),
                         F.col("exchange").alias("exchange_value"), "currency_name", "currency_symbol",
                         "exchange_country")
    order = asc("exchange_date", "exchange_value", "exchange_currency", "currency_name", "currency_symbol",
                "exchange_country")
    return number_rows(rows, order, "exchange_surrogate_key")


def dim_stores(stores: DataFrame) -> DataFrame:
    """Stores with the online store's area set to zero."""
    area = F.when(norm_text("state") == "online", F.lit(0)).otherwise(F.col("square_meters"))
    rows = stores.select("store_key", F.col("country").alias("store_country"), F.col("state").alias("store_state"),
                         area.cast("int").alias("square_meters"), F.col("open_date").alias("store_opendate"))
    return number_rows(rows, asc(*rows.columns), "store_surrogate_key")


# ---------------------------------------------------------------------------
# Amounts
# ---------------------------------------------------------------------------


def local_amount(unit_usd: Column, quantity: Column, rate: Column) -> Column:
    """Unit amount x quantity x rate, rounded once half away from zero, as decimal(10,2).

    ANSI mode makes a value beyond decimal(10,2) fail the job instead of wrapping.
    """
    return F.round(unit_usd * quantity * rate, 2).cast("decimal(10,2)")


def fact_amounts(unit_cost: str, unit_price: str, margin: str, quantity: str, rate: str) -> list[Column]:
    q = F.col(quantity)
    return [
        (F.col(unit_cost) * q).alias("product_cost_usd"),
        (F.col(unit_price) * q).alias("product_price_usd"),
        (F.col(margin) * q).alias("product_gross_margin_usd"),
    ], [
        local_amount(F.col(unit_cost), q, F.col(rate)).alias("product_cost_local_currency"),
        local_amount(F.col(unit_price), q, F.col(rate)).alias("product_price_local_currency"),
    ]


# ---------------------------------------------------------------------------
# The model: silver inputs, dimensions and facts of one folder of landed data
# ---------------------------------------------------------------------------


class StarSchema:
    """Silver tables, gold dimensions and facts of one folder of landed sources.

    Dimensions are numbered (and so materialised) once per instance and shared by
    both facts, so fact surrogate keys always match the dimensions.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, as_of: dt.date = S.DEFAULT_AS_OF,
                 bronze=None):
        self.spark = spark
        self.as_of = as_of
        self.bronze = bronze if bronze is not None else S.BronzeInputs(spark, source_dir)

    # silver -----------------------------------------------------------------
    @cached_property
    def silver_sales(self) -> DataFrame:
        return S.silver_copy(self.bronze.sales, S.BRONZE_SALES_COLUMNS, self.as_of)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return S.silver_customers(self.bronze.customers, self.as_of)

    @cached_property
    def silver_products(self) -> DataFrame:
        return S.silver_products(self.bronze.products, self.as_of)

    @cached_property
    def silver_subcategories(self) -> DataFrame:
        return S.silver_subcategories(self.bronze.subcategories, self.as_of)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return S.silver_categories(self.bronze.categories, self.as_of)

    @cached_property
    def silver_stores(self) -> DataFrame:
        return S.silver_stores(self.bronze.stores, self.as_of)

    @cached_property
    def silver_rates(self) -> DataFrame:
        return S.silver_copy(self.bronze.rates, S.RATE_COLUMNS, self.as_of)

    @cached_property
    def silver_currencies(self) -> DataFrame:
        return S.silver_copy(self.bronze.currencies, S.CURRENCY_TEXT_COLUMNS, self.as_of)

    # dimensions --------------------------------------------------------------
    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self.silver_products, self.silver_subcategories, self.silver_categories)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.silver_customers)

    @cached_property
    def dim_exchangerates(self) -> DataFrame:
        return dim_exchangerates(self.silver_rates, self.silver_currencies)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return dim_stores(self.silver_stores)

    # facts -------------------------------------------------------------------
    def fact_sales(self, keep_business_keys: bool = False) -> DataFrame:
        """Every matching product, customer version and rate row joined to each sale.

        ``keep_business_keys`` adds the sale's own product and customer keys as
        ``_sale_product_key`` and ``_sale_customer_key``, for tracing misses.
        """
        sales = self.silver_sales
        # Written lookups have a known size, so the sales are shuffled only for those that are large.
        prod = written(self.dim_products.select(
            F.col("product_key").alias("_p_key"), "product_surrogate_key", "unit_cost_usd", "unit_price_usd",
            "gross_margin"), "product-lookup")
        cust = self.dim_customers.select(
            F.col("customer_key").alias("_c_key"), "customer_surrogate_key")
        store = self.dim_stores.select(F.col("store_key").alias("_s_key"), "store_surrogate_key")
        rate = written(self.dim_exchangerates.select(
            norm_code("exchange_currency").alias("_r_cur"), F.col("exchange_date").alias("_r_date"),
            "exchange_surrogate_key", "exchange_value", "currency_name"), "rate-lookup")
        joined = (sales
                  .join(prod, sales["product_key"] == F.col("_p_key"), "left")
                  .join(store, sales["store_key"] == F.col("_s_key"), "left")
                  .join(rate, (norm_code(sales["currency_code"]) == F.col("_r_cur"))
                        & (sales["order_date"] == F.col("_r_date")), "left"))
        usd, local = fact_amounts("unit_cost_usd", "unit_price_usd", "gross_margin", "quantity", "exchange_value")
        valued = joined.select(
            "row_key", "order_number", "line_item", F.col("store_surrogate_key").alias("store_key"),
            F.col("product_surrogate_key").alias("product_key"), F.col("exchange_surrogate_key").alias("exchange_key"),
            "order_date", "delivery_date", "quantity", *usd, F.col("currency_name").alias("country_currency"), *local,
            sales["product_key"].alias("_sale_product_key"), sales["customer_key"].alias("_sale_customer_key"))
        # Customers come last, so that amounts are worked out once for each sale and not for each version of its customer.
        return valued.join(cust, F.col("_sale_customer_key") == F.col("_c_key"), "left") \
            .withColumn("customer_key", F.col("customer_surrogate_key")).select(
                *FACT_COLUMNS, *(["_sale_product_key", "_sale_customer_key"] if keep_business_keys else []))

    def _product_pick(self) -> DataFrame:
        """Per business product key, the dimension row with the smallest surrogate key."""
        attrs = ["product_surrogate_key", "unit_cost_usd", "unit_price_usd", "gross_margin", "product_name",
                 "category_name", "price_band", "is_seasonal"]
        picked = self.dim_products.groupBy("product_key").agg(F.min(F.struct(*attrs)).alias("_p"))
        return picked.select(F.col("product_key").alias("_p_key"), *[F.col(f"_p.{a}").alias(a) for a in attrs])

    def _rate_pick(self) -> DataFrame:
        """Per currency (ignoring case and trailing spaces) and date, the smallest surrogate key."""
        attrs = ["exchange_surrogate_key", "exchange_value", "currency_name", "exchange_currency"]
        picked = self.dim_exchangerates.groupBy(
            norm_code("exchange_currency").alias("_r_cur"), F.col("exchange_date").alias("_r_date")
        ).agg(F.min(F.struct(*attrs)).alias("_r"))
        return picked.select("_r_cur", "_r_date", *[F.col(f"_r.{a}").alias(a) for a in attrs])

    def _customer_intervals(self) -> DataFrame:
        """Per customer, spans of dates with the version that counts on them; spans never overlap.

        On each date that is the valid version with the greatest start date (smallest
        surrogate key on ties). Dates before every start of the key take its earliest
        version; other dates without a valid version have no span. Work is on the
        dimension alone, so the sales need a single join.
        """
        attrs = ["customer_surrogate_key", "customer_country", "customer_continent", "customer_name"]
        dims = self.dim_customers.select(
            F.col("customer_key").alias("_c_key"), "customer_startdate", "customer_enddate", *attrs)
        cuts = dims.select("_c_key", F.explode(F.array("customer_startdate", "customer_enddate")).alias("_from")) \
            .filter("_from is not null").distinct()
        valid = (F.col("customer_startdate") <= F.col("_from")) & (
            F.col("customer_enddate").isNull() | (F.col("_from") < F.col("customer_enddate")))
        chosen = F.max(F.when(valid, F.struct("customer_startdate", (-F.col("customer_surrogate_key")).alias("_neg"), *attrs)))
        spans = cuts.join(dims, "_c_key").groupBy("_c_key", "_from").agg(chosen.alias("_v")).withColumn(
            "_to", F.lead("_from").over(Window.partitionBy("_c_key").orderBy("_from")))
        earliest = dims.groupBy("_c_key").agg(F.min(F.struct("customer_startdate", *attrs)).alias("_v"))
        fields = [F.col(f"_v.{a}").alias(a) for a in attrs]
        return spans.filter("_v is not null").select("_c_key", "_from", "_to", *fields).unionByName(
            earliest.filter("_v.customer_startdate is not null").select(
                "_c_key", F.lit(None).cast("date").alias("_from"), F.col("_v.customer_startdate").alias("_to"), *fields))

    def _with_customers(self, sales: DataFrame) -> DataFrame:
        """Sales with the customer version of their order date.

        Sales without a customer are spread over many keys that match nothing, so they do
        not meet in one task.
        """
        spread = F.when(F.col("customer_key").isNull(), 1 + F.pmod(F.xxhash64("row_key"), F.lit(4096))).otherwise(0)
        d = F.col("order_date")
        spans = self._customer_intervals().withColumn("_c_spread", F.lit(0).cast("bigint"))
        return sales.withColumn("_spread", spread.cast("bigint")).join(
            spans, (F.coalesce("customer_key", F.lit(0)) == F.col("_c_key")) & (F.col("_spread") == F.col("_c_spread"))
            & d.isNotNull() & (F.col("_from").isNull() | (F.col("_from") <= d)) & (F.col("_to").isNull() | (d < F.col("_to"))),
            "left")

    @cached_property
    def fact_wide(self) -> DataFrame:
        """One row per sale with the fact columns and the dimension attributes reports use."""
        return self._wide(self._with_customers(self.silver_sales)).withColumn(
            "customer_business_key", F.when(F.col("customer_key").isNotNull(), F.col("_sale_customer_key"))).drop(
            "_sale_customer_key")

    @cached_property
    def fact_without_customers(self) -> DataFrame:
        """The same rows for reports that ask nothing about customers: the customer columns are NULL."""
        missing = {"customer_surrogate_key": "bigint", "customer_name": "string", "customer_country": "string",
                   "customer_continent": "string"}
        return self._wide(self.silver_sales.select("*", *[F.lit(None).cast(t).alias(c) for c, t in missing.items()])) \
            .drop("_sale_customer_key")

    def _wide(self, sales: DataFrame) -> DataFrame:
        """Join the product, store and rate of each sale. Catalyst leaves out joins whose columns nobody reads.

        Products and rates are written first, so that their sizes are known when the joins with the sales are planned.
        """
        prod, rate = written(self._product_pick(), "product-lookup"), written(self._rate_pick(), "rate-lookup")
        store = self.dim_stores.select(
            F.col("store_key").alias("_s_key"), "store_surrogate_key", "store_country",
            F.col("square_meters").alias("store_square_meters"))
        joined = (sales
                  .join(prod, sales["product_key"] == F.col("_p_key"), "left")
                  .join(store, sales["store_key"] == F.col("_s_key"), "left")
                  .join(rate, (norm_code(sales["currency_code"]) == F.col("_r_cur"))
                        & (sales["order_date"] == F.col("_r_date")), "left"))
        usd, local = fact_amounts("unit_cost_usd", "unit_price_usd", "gross_margin", "quantity", "exchange_value")
        return joined.select(
            "row_key", "order_number", "line_item", F.col("customer_surrogate_key").alias("customer_key"),
            F.col("store_surrogate_key").alias("store_key"), F.col("product_surrogate_key").alias("product_key"),
            F.col("exchange_surrogate_key").alias("exchange_key"), "order_date", "delivery_date", "quantity",
            *usd, F.col("currency_name").alias("country_currency"), *local,
            # attributes of the chosen dimension rows, for reporting
            F.when(F.col("product_surrogate_key").isNotNull(), sales["product_key"]).alias("product_business_key"),
            "product_name", "category_name", "price_band", "is_seasonal", sales["customer_key"].alias("_sale_customer_key"),
            "customer_name", "customer_country", "customer_continent",
            F.when(F.col("store_surrogate_key").isNotNull(), sales["store_key"]).alias("store_business_key"),
            "store_country", "store_square_meters", "exchange_currency", "exchange_value")

    def fact_sales_point_in_time(self) -> DataFrame:
        return self.fact_wide.select(*FACT_COLUMNS)


def order_month(day: str = "order_date") -> Column:
    """The month by which the point-in-time fact is stored."""
    return F.date_format(day, "yyyy-MM")


# ---------------------------------------------------------------------------
# Queries over a folder of landed tables
# ---------------------------------------------------------------------------


def dim_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold product dimension."""
    return StarSchema(spark, source_dir).dim_products.select(*DIM_PRODUCT_COLUMNS)


def dim_customers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold customer dimension: one row per silver customer version."""
    return StarSchema(spark, source_dir).dim_customers.select(*DIM_CUSTOMER_COLUMNS)


def dim_exchangerates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold exchange rate dimension."""
    return StarSchema(spark, source_dir).dim_exchangerates.select(*DIM_RATE_COLUMNS)


def dim_stores_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold store dimension."""
    return StarSchema(spark, source_dir).dim_stores.select(*DIM_STORE_COLUMNS)


def fact_sales_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold sales fact as the established views build it (every customer version joined)."""
    return StarSchema(spark, source_dir).fact_sales()


def fact_sales_point_in_time_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold sales fact with exactly one row per sale and the customer version valid at the order."""
    return StarSchema(spark, source_dir).fact_sales_point_in_time()


def sales_star_wide_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The point-in-time fact with its dimension attributes, for reporting."""
    wide = StarSchema(spark, source_dir).fact_wide
    return wide.select(
        "row_key", "order_number", "line_item", "order_date", "quantity", "product_price_usd",
        "product_price_local_currency", F.col("product_business_key").alias("product_key"), "product_name",
        "category_name", "price_band", F.col("customer_business_key").alias("customer_key"), "customer_name",
        "customer_country", F.col("store_business_key").alias("store_key"), "store_country",
        "exchange_currency", "exchange_value")
