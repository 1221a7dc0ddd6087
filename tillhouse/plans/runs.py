"""Scheduled warehouse runs: landed sources -> bronze -> silver and quarantine -> gold.

Each layer run writes its tables into a :class:`~tillhouse.sources.tables.Warehouse`
and records every step (state, start, end, message) in the warehouse's run log.
A failing step is logged as failed and raises, so a run never reports success
after an error. Layers run one after another; each reads what the previous one
committed.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import traceback
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.quarantine import append_findings
from tillhouse.plans import bronze as B
from tillhouse.plans import quarantine as Q
from tillhouse.plans import silver as S
from tillhouse.plans.audit import row_counts
from tillhouse.plans.gold import (
    DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, DIM_RATE_COLUMNS, DIM_STORE_COLUMNS, StarSchema,
    order_month,
)
from tillhouse.schemas import (
    BRONZE_SALES_COLUMNS, CATEGORY_COLUMNS, CURRENCY_TEXT_COLUMNS, CUSTOMER_COLUMNS, PRODUCT_COLUMNS,
    RATE_COLUMNS, STORE_COLUMNS, SUBCATEGORY_COLUMNS,
)
from tillhouse.session import run_dir
from tillhouse.sources.csv_files import load_csv_by_position, write_csv
from tillhouse.sources.documents import status_gate
from tillhouse.sources.landed import LANDED_TABLES, Landed
from tillhouse.sources.releases import Releases
from tillhouse.sources.tables import Warehouse

RUN_LOG_DDL = ("run_id string, layer string, step string, state string, started timestamp_ntz, "
               "ended timestamp_ntz, message string")

BRONZE_TABLES = ["erp_subcategory", "erp_category", "erp_products", "pos_stores", "fin_exchange_rates",
                 "pos_sales", "crm_customers", "fin_currency_data"]
SILVER_TABLES = ["crm_customers", "pos_sales", "pos_stores", "fin_exchange_rates", "fin_currency_data",
                 "erp_products", "erp_subcategory", "erp_category"]
QUARANTINE_TABLES = ["customers", "products"]
GOLD_TABLES = ["dim_products", "dim_customers", "dim_exchangerates", "dim_stores", "fact_sales"]


def layer_tables() -> dict[str, dict[str, str]]:
    """Every bronze, silver and quarantine table with its schema, for creating an empty warehouse."""
    from tillhouse.schemas import CATEGORY_DDL, CURRENCY_DDL, CUSTOMER_DDL, SUBCATEGORY_DDL
    stamp = ", dwh_create_date timestamp_ntz"
    sales = ("order_number bigint, line_item int, order_date date, delivery_date date, customer_key bigint, "
             "store_key bigint, product_key bigint, quantity int, currency_code string, row_key string")
    products_text = ("product_key bigint, product_name string, brand string, color string, unit_cost_usd string, "
                     "unit_price_usd string, subcategory_key bigint, category_key bigint")
    products = ("product_key bigint, product_name string, brand string, color string, "
                "unit_cost_usd decimal(10,2), unit_price_usd decimal(10,2), subcategory_key bigint, "
                "category_key bigint")
    stores = "store_key bigint, country string, state string, square_meters int, open_date date"
    rates = "rate_date date, currency string, exchange decimal(10,4)"
    quarantine = ("quarantine_id bigint, {key} bigint, field_name string, field_value string, "
                  "error_reason string, load_date timestamp_ntz")
    bronze = {
        "erp_subcategory": SUBCATEGORY_DDL, "erp_category": CATEGORY_DDL, "erp_products": products_text,
        "pos_stores": stores, "fin_exchange_rates": rates,
        "pos_sales": sales + ", extract_file string, landed_at timestamp_ntz",
        "crm_customers": CUSTOMER_DDL, "fin_currency_data": CURRENCY_DDL,
    }
    silver = {
        "crm_customers": CUSTOMER_DDL + stamp, "pos_sales": sales + stamp, "pos_stores": stores + stamp,
        "fin_exchange_rates": rates + stamp, "fin_currency_data": CURRENCY_DDL + stamp,
        "erp_products": products + stamp, "erp_subcategory": SUBCATEGORY_DDL + stamp,
        "erp_category": CATEGORY_DDL + stamp,
    }
    return {"bronze": bronze, "silver": silver,
            "quarantine": {"customers": quarantine.format(key="customer_key"),
                           "products": quarantine.format(key="product_key")}}


class StepFailed(RuntimeError):
    """A run step failed; the failure is in the run log."""


class RunLog:
    """Step records of one run, appended to ``audit.run_log`` as each step ends."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.run_id = run_id or dt.datetime.now().strftime("%Y%m%d%H%M%S-") + uuid.uuid4().hex[:6]

    def _record(self, layer, step, state, started, ended, message):
        row = self.warehouse.spark.createDataFrame(
            [(self.run_id, layer, step, state, started, ended, message)], RUN_LOG_DDL)
        self.warehouse.append("audit", "run_log", row)

    @contextlib.contextmanager
    def step(self, layer: str, step: str):
        started = dt.datetime.now()
        notes: list[str] = []
        try:
            yield notes
        except Exception as exc:
            self._record(layer, step, "failed", started, dt.datetime.now(),
                         f"{type(exc).__name__}: {exc}\n{traceback.format_exc(limit=3)}")
            raise StepFailed(f"{layer}.{step} failed: {exc}") from exc
        self._record(layer, step, "success", started, dt.datetime.now(), "; ".join(notes) or None)

    def records(self) -> DataFrame:
        return self.warehouse.read("audit", "run_log").filter(F.col("run_id") == self.run_id)


# ---------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------


def run_bronze(warehouse: Warehouse, landed: dict[str, DataFrame], log: RunLog) -> DataFrame:
    """Load every landed source into bronze; returns (layer, table_name, row_count) of the tables after it."""
    spark = warehouse.spark
    with log.step("bronze", "count_before") as notes:
        before = {t: warehouse.count("bronze", t) for t in BRONZE_TABLES}
        notes.append(", ".join(f"{t}={n}" for t, n in before.items()))
    with log.step("bronze", "subcategories") as notes:
        _ok, failed = status_gate(landed["erp_subcategory_responses"])
        n_failed = failed.count()
        if n_failed:
            notes.append(f"{n_failed} failed fetches not loaded")
        records = B.subcategory_records(landed["erp_subcategory_responses"]).select(*SUBCATEGORY_COLUMNS)
        staged = B.stage_json_lines(records, f"{run_dir(spark, 'subcategory-stage')}/records.jsonl")
        warehouse.overwrite("bronze", "erp_subcategory", staged)
    with log.step("bronze", "bulk_tables"):
        warehouse.overwrite("bronze", "erp_category",
                            B.category_records(landed["erp_category_files"]).select(*CATEGORY_COLUMNS))
        warehouse.overwrite("bronze", "erp_products", B.products_from_source(landed["erp_products"]))
        warehouse.overwrite("bronze", "pos_stores", B.stores_from_source(landed["pos_stores"]))
        warehouse.overwrite("bronze", "fin_exchange_rates", landed["fin_exchange_rates"].select(*RATE_COLUMNS))
    with log.step("bronze", "sales") as notes:
        report = B.load_sales_extracts(warehouse, landed["pos_sales_extract"])
        totals = report.agg(F.count(F.lit(1)).alias("files"), F.sum("rows_appended").alias("rows")).first()
        notes.append(f"{totals['files']} files, {totals['rows'] or 0} lines appended")
    with log.step("bronze", "customers") as notes:
        changes = landed["crm_customer_changes"]
        warehouse.overwrite("bronze", "crm_customers", landed["crm_customers"].select(*CUSTOMER_COLUMNS))
        base = warehouse.read("bronze", "crm_customers")
        warehouse.overwrite("bronze", "crm_customers", B.customer_history(base, changes).select(*CUSTOMER_COLUMNS))
        notes.append(f"{changes.count()} change lines applied")
    with log.step("bronze", "currencies") as notes:
        scrape = B.scrape_currency_pages(landed["fin_currency_pages"])
        if scrape.latest_failed.count():
            notes.append("latest currency fetch failed; loaded the latest good page")
        n_ragged = scrape.ragged.count()
        if n_ragged:
            notes.append(f"{n_ragged} ragged rows rejected")
        path = f"{run_dir(spark, 'currency-export')}/currencies.csv"
        write_csv(scrape.rows, path, single_file=True)
        loaded = load_csv_by_position(spark, path, B.CURRENCY_FIELDS, max_errors=1 << 30)
        warehouse.overwrite("bronze", "fin_currency_data", B.typed_currencies(loaded.accepted))
    return row_counts({t: warehouse.read("bronze", t) for t in BRONZE_TABLES}, layer="bronze")


class StoredBronze:
    """Bronze tables read back from a warehouse, in the shape the silver transforms take."""

    def __init__(self, warehouse: Warehouse):
        self.w = warehouse

    customers = property(lambda self: self.w.read("bronze", "crm_customers"))
    categories = property(lambda self: self.w.read("bronze", "erp_category"))
    subcategories = property(lambda self: self.w.read("bronze", "erp_subcategory"))
    products = property(lambda self: self.w.read("bronze", "erp_products"))
    stores = property(lambda self: self.w.read("bronze", "pos_stores"))
    currencies = property(lambda self: self.w.read("bronze", "fin_currency_data"))
    rates = property(lambda self: self.w.read("bronze", "fin_exchange_rates"))
    sales = property(lambda self: self.w.read("bronze", "pos_sales").select(*BRONZE_SALES_COLUMNS))


# ---------------------------------------------------------------------------
# Silver and quarantine
# ---------------------------------------------------------------------------


def run_silver(warehouse: Warehouse, log: RunLog, as_of: dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Cleanse every bronze table into silver and append new quarantine findings."""
    b = StoredBronze(warehouse)
    jobs = {
        "crm_customers": lambda: S.silver_customers(b.customers, as_of),
        "pos_sales": lambda: S.silver_copy(b.sales, BRONZE_SALES_COLUMNS, as_of),
        "pos_stores": lambda: S.silver_stores(b.stores, as_of),
        "fin_exchange_rates": lambda: S.silver_copy(b.rates, RATE_COLUMNS, as_of),
        "fin_currency_data": lambda: S.silver_copy(b.currencies, CURRENCY_TEXT_COLUMNS, as_of),
        "erp_products": lambda: S.silver_products(b.products, as_of),
        "erp_subcategory": lambda: S.silver_subcategories(b.subcategories, as_of),
        "erp_category": lambda: S.silver_categories(b.categories, as_of),
    }
    for table, job in jobs.items():
        with log.step("silver", table):
            warehouse.overwrite("silver", table, job())
    findings = {
        "customers": (lambda: Q.customer_findings(b.customers, as_of), "customer_key"),
        "products": (lambda: Q.product_findings(b.products), "product_key"),
    }
    for table, (finder, key) in findings.items():
        with log.step("quarantine", table) as notes:
            existing = None
            if warehouse.exists("quarantine", table):
                existing = warehouse.read("quarantine", table).withColumnRenamed(key, "business_key")
            new_rows = append_findings(existing, finder(), as_of, repeats=True)
            n = new_rows.count()
            warehouse.append("quarantine", table, new_rows.select(
                "quarantine_id", F.col("business_key").alias(key), *Q.FINDING_COLUMNS, "load_date"))
            notes.append(f"{n} new findings")
    silver = row_counts({t: warehouse.read("silver", t) for t in SILVER_TABLES}, layer="silver")
    quarantine = row_counts({t: warehouse.read("quarantine", t) for t in QUARANTINE_TABLES}, layer="quarantine")
    return silver.unionByName(quarantine)


def write_quarantine_review(warehouse: Warehouse, log: RunLog) -> None:
    """The review table of every quarantined row, written after the silver load."""
    with log.step("quarantine", "review"):
        review = Q.quarantine_review(warehouse.read("quarantine", "customers"),
                                     warehouse.read("quarantine", "products"))
        warehouse.overwrite("quarantine", "review", review)


# ---------------------------------------------------------------------------
# Gold
# ---------------------------------------------------------------------------


class StoredSilverStar(StarSchema):
    """The star schema built from silver tables committed in a warehouse."""

    def __init__(self, warehouse: Warehouse, as_of: dt.date = S.DEFAULT_AS_OF):
        super().__init__(warehouse.spark, None, as_of, bronze=StoredBronze(warehouse))
        w = warehouse
        self.__dict__.update({
            "silver_sales": w.read("silver", "pos_sales"),
            "silver_customers": w.read("silver", "crm_customers"),
            "silver_products": w.read("silver", "erp_products"),
            "silver_subcategories": w.read("silver", "erp_subcategory"),
            "silver_categories": w.read("silver", "erp_category"),
            "silver_stores": w.read("silver", "pos_stores"),
            "silver_rates": w.read("silver", "fin_exchange_rates"),
            "silver_currencies": w.read("silver", "fin_currency_data"),
        })


def publish_gold(releases: Releases, star: StarSchema, log: RunLog) -> DataFrame:
    """Build the dimensions and both facts together and publish them as one release.

    ``fact_sales`` repeats the sales of customers with several versions, as established
    reports expect; ``fact_sales_point_in_time`` has one row per sale. Readers see all tables of the release
    at once, or those of the one before if a step fails. The row counts returned cover the four
    dimensions and ``fact_sales``.
    """
    builds = {
        "dim_products": lambda: star.dim_products.select(*DIM_PRODUCT_COLUMNS),
        "dim_customers": lambda: star.dim_customers.select(*DIM_CUSTOMER_COLUMNS),
        "dim_exchangerates": lambda: star.dim_exchangerates.select(*DIM_RATE_COLUMNS),
        "dim_stores": lambda: star.dim_stores.select(*DIM_STORE_COLUMNS),
        "fact_sales_point_in_time": lambda: star.fact_sales_point_in_time(),
        "fact_sales": lambda: star.fact_sales(),
    }
    release = releases.next()
    for table, build in builds.items():
        with log.step("gold", table):
            releases.write(release, table, build(), part=order_month() if table == "fact_sales_point_in_time" else None)
    with log.step("gold", "publish") as notes:
        loads = releases.loads_covered("pos_sales") if releases.warehouse.exists("bronze", "pos_sales") else None
        releases.publish(release, list(builds), kept=loads)
        notes.append(f"release {release}")
    return releases.row_counts(GOLD_TABLES).select(F.lit("gold").alias("layer"), "table_name", "row_count")


def run_gold(warehouse: Warehouse, log: RunLog, as_of: dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Publish the star schema of the warehouse's silver tables, and name its tables in this session."""
    releases = Releases(warehouse)
    counts = publish_gold(releases, StoredSilverStar(warehouse, as_of), log)
    for table in [*GOLD_TABLES, "fact_sales_point_in_time"]:
        releases.read(table).createOrReplaceTempView(table)
    return counts


# ---------------------------------------------------------------------------
# Whole runs, as queries over a folder of landed tables
# ---------------------------------------------------------------------------


def landed_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    landed = Landed(spark, source_dir)
    return {name: landed.table(name) for name in LANDED_TABLES}


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A fresh warehouse in the shared folder for one run."""
    return Warehouse(spark, run_dir(spark, "warehouse"))


def bronze_ingest_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per bronze table after one bronze run over everything landed."""
    w = new_warehouse(spark)
    return run_bronze(w, landed_tables(spark, source_dir), RunLog(w))


def silver_refresh_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per silver and quarantine table after bronze and one silver run."""
    w = new_warehouse(spark)
    log = RunLog(w)
    run_bronze(w, landed_tables(spark, source_dir), log)
    return run_silver(w, log)


def gold_publish_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per gold table after bronze, silver and one gold run."""
    w = new_warehouse(spark)
    log = RunLog(w)
    run_bronze(w, landed_tables(spark, source_dir), log)
    run_silver(w, log)
    return run_gold(w, log)


def daily_warehouse_run(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                        as_of: dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """The daily job: bronze, then silver and quarantine (with the review table), then gold.

    Returns the 23 (layer, table_name, row_count) rows of the three layer runs.
    """
    w = warehouse or new_warehouse(spark)
    log = RunLog(w)
    counts_bronze = run_bronze(w, landed_tables(spark, source_dir), log)
    counts_silver = run_silver(w, log, as_of)
    write_quarantine_review(w, log)
    counts_gold = run_gold(w, log, as_of)
    return counts_bronze.unionByName(counts_silver).unionByName(counts_gold)


def daily_warehouse_run_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every table after one daily run from landed sources to gold."""
    return daily_warehouse_run(spark, source_dir)
