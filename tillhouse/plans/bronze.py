"""Bronze layer: landed sources loaded into typed raw tables.

Every function here is a DataFrame job over the landed tables of one folder
(see :mod:`tillhouse.sources.landed`). Functions ending in ``_query`` take
``(spark, source_dir)`` and return the table a load leaves behind; the ``load_*``
functions perform the load into a :class:`~tillhouse.sources.tables.Warehouse`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_birthday_text, parse_month_day_year
from tillhouse.functions.keys import padded_row_key
from tillhouse.operators.dedup import first_per_group
from tillhouse.operators.incremental import AppendPlan, first_seen_plan, high_water_mark_plan
from tillhouse.operators.joins import checkpointed, written
from tillhouse.operators.ordering import By
from tillhouse.operators.scd2 import applied_changes, scd2_apply, valid_on
from tillhouse.schemas import (
    BRONZE_SALES_COLUMNS, CATEGORY_COLUMNS, CURRENCY_TEXT_COLUMNS, CUSTOMER_CHANGE_FIELDS,
    CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALES_EXTRACT_COLUMNS, SALES_EXTRACT_DDL, STORE_COLUMNS,
    SUBCATEGORY_COLUMNS,
)
from tillhouse.sources.csv_files import Field, load_csv_by_position, load_csvs_by_header, write_csv
from tillhouse.sources.documents import html_table_rows, json_array_records, latest_row, status_gate
from tillhouse.sources.landed import Landed
from tillhouse.session import run_dir

# ---------------------------------------------------------------------------
# Sales extracts: incremental append by high-water mark
# ---------------------------------------------------------------------------


def keyed_sales_lines(extract: DataFrame) -> DataFrame:
    """Extract lines with the padded row key added."""
    return extract.withColumn("row_key", padded_row_key("order_number", "line_item"))


# What tells one landed extract file from another.
EXTRACT_FILE = ["extract_file", "landed_at"]


def largest_row_keys(lines: DataFrame) -> DataFrame:
    """The largest ``row_key`` of each extract file, in text order; NULL where a file has none.

    Keys of the usual width sort like their numbers, which are compared without sorting all
    lines. Only the others are compared as text.
    """
    usual = F.col("order_number").between(0, 9_999_999) & F.col("line_item").between(0, 999)
    numbers = lines.groupBy(*EXTRACT_FILE).agg(F.max(F.when(usual, F.col("order_number") * 1000 + F.col("line_item"))).alias("_n"))
    texts = numbers.select(*EXTRACT_FILE, padded_row_key(F.expr("_n div 1000"), F.col("_n") % 1000).alias("row_key"))
    others = lines.filter(~usual).groupBy(*EXTRACT_FILE).agg(F.max("row_key").alias("row_key"))
    return texts.unionByName(others).groupBy(*EXTRACT_FILE).agg(F.max("row_key").alias("row_key"))


def plan_sales_append(extract: DataFrame, prior_mark: str | None = None) -> AppendPlan:
    """Which extract lines a per-file high-water-mark append keeps (files in landing order)."""
    lines = keyed_sales_lines(extract)
    return high_water_mark_plan(lines, file_col="extract_file", landed_col="landed_at", key_col="row_key",
                                prior_mark=prior_mark, largest=largest_row_keys(lines))


def sales_incremental_load_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze sales after appending every landed extract to an empty table, keeping only lines
    whose row key sorts above the largest key loaded before their file."""
    plan = plan_sales_append(Landed(spark, source_dir).pos_sales_extract)
    return plan.appended.select(*BRONZE_SALES_COLUMNS)


def sales_incremental_anti_join_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze sales when each row key loads once, from the first file that carries it.

    Late lines load; re-sent and amended lines of a loaded key do not; NULL keys are dropped.
    """
    lines = keyed_sales_lines(Landed(spark, source_dir).pos_sales_extract)
    ties = ["quantity"] + [c for c in SALES_EXTRACT_COLUMNS if c != "quantity"]
    picked = first_seen_plan(lines, file_col="extract_file", landed_col="landed_at", key_col="row_key",
                             tie_cols=ties)
    return picked.select("row_key", *SALES_EXTRACT_COLUMNS)


# Columns of a sales extract file with their types.
SALES_FIELDS = [Field(*column.split()) for column in SALES_EXTRACT_DDL.split(", ")]


def load_sales_csvs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of sales extract files whose columns may come in any order."""
    return load_csvs_by_header(spark, paths, SALES_FIELDS)


def lines_to_load(extract: DataFrame, log: DataFrame) -> DataFrame:
    """The lines of extract files that are not in the load log.

    The log is a table of unknown size. Its few files are written, so that the lines are not shuffled to leave them out.
    """
    return extract.join(written(log.select(*EXTRACT_FILE), "loaded-files"), EXTRACT_FILE, "left_anti")


def load_sales_extracts(warehouse, extract: DataFrame) -> DataFrame:
    """Append the not-yet-loaded extract files to ``bronze.pos_sales``; returns the per-file report.

    The load log ``audit.sales_load_log`` holds one row per loaded file (its landing time,
    mark, lines and largest appended key), so the state in front of a load comes
    from that small table, never from a scan of the sales. The log is written after
    the lines, under the same load name. Lines of a load that broke off between the two
    writes are taken out before the next load, whatever files have landed since, so no
    line is appended twice.
    """
    for load in warehouse.loads("bronze", "pos_sales") - warehouse.loads("audit", "sales_load_log"):
        warehouse.remove_load("bronze", "pos_sales", load)
    prior_mark, pending = None, extract
    if warehouse.exists("audit", "sales_load_log"):
        log = warehouse.read("audit", "sales_load_log")
        prior_mark = log.agg(F.max("max_key")).first()[0]
        pending = lines_to_load(extract, log)
    plan = plan_sales_append(pending, prior_mark)
    # The load is named for its files, so the same files make the same load.
    n, content = plan.files.agg(F.count("*"), F.bit_xor(F.xxhash64("_file", "_landed"))).first()
    if not n:
        return plan.file_report().limit(0)
    load_id = f"load-{n}-{content & (1 << 64) - 1:016x}"
    appended = plan.appended.select(*BRONZE_SALES_COLUMNS, "extract_file", "landed_at")
    warehouse.append_load("bronze", "pos_sales", appended, load_id)
    largest = largest_row_keys(warehouse.read_load("bronze", "pos_sales", load_id)).withColumnRenamed("row_key", "max_key")
    report = (plan.file_report().withColumnRenamed("_file", "extract_file").withColumnRenamed("_landed", "landed_at")
              .withColumnRenamed("_mark", "mark").join(largest, EXTRACT_FILE, "left"))
    report = checkpointed(report)
    warehouse.append_load("audit", "sales_load_log", report, load_id)
    return report


# ---------------------------------------------------------------------------
# Customers: base file, then type 2 history from change lines
# ---------------------------------------------------------------------------


def customer_change_lines(changes: DataFrame) -> DataFrame:
    """Change lines with the birthday text read as a date."""
    return changes.withColumn("birthday", parse_birthday_text("birthday"))


def _scd2(base: DataFrame, lines: DataFrame) -> DataFrame:
    return scd2_apply(base.select(*CUSTOMER_COLUMNS), lines, key="customer_key",
                      version_cols=CUSTOMER_CHANGE_FIELDS + ["birthday"], file_col="change_file",
                      landed_col="landed_at", line_col="line_number")


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Base customer rows plus every change line applied as a type 2 version in feed order."""
    return _scd2(customers, customer_change_lines(changes))


def customer_history_skip_unchanged(customers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """History when lines equal to the key's current active version change nothing.

    Returns ``(history, flagged_lines)``; ``flagged_lines`` has ``_skipped``.
    """
    lines = customer_change_lines(changes)
    flagged = applied_changes(customers, lines, key="customer_key",
                              compare_cols=CUSTOMER_CHANGE_FIELDS + ["birthday"], file_col="change_file",
                              landed_col="landed_at", line_col="line_number")
    flagged = checkpointed(flagged)
    history = _scd2(customers, flagged.filter(~F.col("_skipped")).drop("_skipped"))
    return history, flagged


def customer_scd2_load_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history: the base file, then every change line as a type 2 version."""
    landed = Landed(spark, source_dir)
    return customer_history(landed.crm_customers, landed.crm_customer_changes)


def customer_scd2_skip_unchanged_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history where change lines identical to the current active version are skipped."""
    landed = Landed(spark, source_dir)
    history, _ = customer_history_skip_unchanged(landed.crm_customers, landed.crm_customer_changes)
    return history


def customer_change_classify_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change line labelled 'new' (first sight of the key) or 'existing'."""
    landed = Landed(spark, source_dir)
    changes = landed.crm_customer_changes
    known = landed.crm_customers.select("customer_key").distinct().withColumn("_known", F.lit(True))
    first = changes.groupBy("customer_key").agg(
        F.min(F.struct("landed_at", "change_file", "line_number")).alias("_first"))
    joined = (changes.join(first, "customer_key", "left").join(known, "customer_key", "left"))
    is_first = (F.col("_first.landed_at") == F.col("landed_at")) & (F.col("_first.change_file") == F.col("change_file")) \
        & (F.col("_first.line_number") == F.col("line_number"))
    kind = F.when(F.col("_known").isNull() & is_first, "new").otherwise("existing")
    return joined.select("change_file", "line_number", "customer_key", kind.alias("kind"))


# ---------------------------------------------------------------------------
# Subcategories from landed API responses
# ---------------------------------------------------------------------------

# JSON keys of a subcategory record and the bronze columns they fill.
SUBCATEGORY_FIELDS = [
    ("SubcategoryKey", "subcategory_key", "int"),
    ("Subcategory", "subcategory", "string"),
    ("CategoryKey", "category_key", "int"),
    ("SubcategoryManager", "subcategory_manager", "string"),
    ("TargetMarketSegment", "target_market_segment", "string"),
    ("ProductCount", "product_count", "int"),
    ("AvgUnitPrice", "avg_unit_price", "decimal(10,2)"),
    ("SubcategoryStatus", "subcategory_status", "string"),
    ("CreatedDate", "created_date", "date"),
    ("UpdatedDate", "updated_date", "date"),
]


def subcategory_records(responses: DataFrame) -> DataFrame:
    """Records of the latest successful API response; failed fetches never load."""
    ok, _failed = status_gate(responses)
    latest = latest_row(ok, ["fetched_at", "url"])
    return json_array_records(latest, "body", SUBCATEGORY_FIELDS)


def subcategory_api_ingest_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze subcategories: the records of the latest status-200 response."""
    return subcategory_records(Landed(spark, source_dir).erp_subcategory_responses).select(*SUBCATEGORY_COLUMNS)


def stage_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write an extract as JSON Lines and read it back with its schema."""
    df.write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


# ---------------------------------------------------------------------------
# Categories from a landed JSON array file
# ---------------------------------------------------------------------------

# JSON keys of a category record (as named in the file) and the bronze columns they fill.
CATEGORY_FIELDS = [
    ("cat key", "category_key", "int"),
    ("cat", "category_name", "string"),
    ("mgr", "category_manager", "string"),
    ("cat type", "category_type", "string"),
    ("seasonal", "is_seasonal", "string"),
    ("Launched", "launch_year", "int"),
    ("CategoryStatus", "category_status", "string"),
    ("Created", "created_date", "timestamp_ntz"),
    ("Updated", "updated_date", "timestamp_ntz"),
]


def category_records(files: DataFrame) -> DataFrame:
    """Records of the latest landed category file: each landed file replaces the table."""
    latest = latest_row(files, ["landed_at", "file_name"])
    return json_array_records(latest, "body", CATEGORY_FIELDS)


def category_file_ingest_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze categories: the records of the latest landed category file."""
    return category_records(Landed(spark, source_dir).erp_category_files).select(*CATEGORY_COLUMNS)


# ---------------------------------------------------------------------------
# Currencies from a fetched HTML page
# ---------------------------------------------------------------------------

CURRENCY_TABLE_CLASS = "ui celled striped inverted grey table"
# Header cell text of the currency table and the column each one fills.
CURRENCY_HEADERS = [
    ("Currency Key", "currency_key"),
    ("Country", "country"),
    ("Currency Name", "currency_name"),
    ("ISO Code", "iso_code"),
    ("Currency Symbol", "currency_symbol"),
    ("Active Status", "active_status"),
    ("Decimal Digits", "decimal_digits"),
]


@dataclass
class CurrencyScrape:
    """Rows of the currency table, the ragged rows left out, and whether the latest fetch failed."""

    rows: DataFrame
    ragged: DataFrame
    latest_failed: DataFrame


def _newest_page(pages: DataFrame) -> DataFrame:
    """The page fetched last; of several fetched at that time, the one with the least url."""
    newest = latest_row(pages, ["fetched_at"])
    return newest.join(newest.agg(F.min("url").alias("url")), "url", "left_semi")


def scrape_currency_pages(pages: DataFrame) -> CurrencyScrape:
    """Text records of the currency table on the latest successfully fetched page."""
    ok, _ = status_gate(pages)
    cells = html_table_rows(_newest_page(ok), "html", CURRENCY_TABLE_CLASS, CURRENCY_HEADERS)
    latest_any = _newest_page(pages).filter(~F.col("status").eqNullSafe(200))
    return CurrencyScrape(cells.filter(~F.col("_ragged")).select(*CURRENCY_TEXT_COLUMNS),
                          cells.filter(F.col("_ragged")).select("_row_pos", *CURRENCY_TEXT_COLUMNS),
                          latest_any.select("url", "status", "fetched_at"))


def currency_page_scrape_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The currency reference table as text records, from the latest good page."""
    return scrape_currency_pages(Landed(spark, source_dir).fin_currency_pages).rows


# Bronze currency columns: integer columns are read from trimmed text; text
# columns have the length limits of the bronze table.
CURRENCY_FIELDS = [
    Field("currency_key", "string"), Field("country", "string", 100), Field("currency_name", "string", 100),
    Field("iso_code", "string", 3), Field("currency_symbol", "string", 5), Field("active_status", "string", 6),
    Field("decimal_digits", "string"),
]


def typed_currencies(text_rows: DataFrame) -> DataFrame:
    """Scraped text rows to typed bronze rows; rows over a length limit are dropped."""
    fits = F.lit(True)
    for f in CURRENCY_FIELDS:
        if f.max_len is not None:
            fits = fits & F.coalesce(F.length(f.name) <= f.max_len, F.lit(True))
    return text_rows.filter(fits).select(
        F.trim("currency_key").try_cast("int").alias("currency_key"), "country", "currency_name", "iso_code",
        "currency_symbol", "active_status", F.trim("decimal_digits").try_cast("int").alias("decimal_digits"))


def currency_bulk_load_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze currencies: the scraped table exported as CSV, bulk loaded by position."""
    scrape = scrape_currency_pages(Landed(spark, source_dir).fin_currency_pages)
    path = f"{run_dir(spark, 'currency-export')}/currencies.csv"
    write_csv(scrape.rows, path, single_file=True)
    load = load_csv_by_position(spark, path, CURRENCY_FIELDS, max_errors=1 << 30)
    return typed_currencies(load.accepted)


def currencies_from_pages(pages: DataFrame) -> DataFrame:
    """Typed bronze currencies straight from the pages (the export round trip left out)."""
    return typed_currencies(scrape_currency_pages(pages).rows)


# ---------------------------------------------------------------------------
# Stores copied from another database; products bulk loaded from CSV
# ---------------------------------------------------------------------------


def stores_from_source(stores: DataFrame) -> DataFrame:
    """The other database's store rows with the open date read from ``M/D/YYYY`` or ``M/D/YY`` text."""
    return stores.select("store_key", "country", "state", "square_meters",
                         parse_month_day_year("open_date").alias("open_date"))


def store_source_copy_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze stores after a full copy of the other database's store table."""
    return stores_from_source(Landed(spark, source_dir).pos_stores).select(*STORE_COLUMNS)


# Bronze product columns in file order with their length limits.
PRODUCT_FIELDS = [
    Field("product_key", "int"), Field("product_name", "string", 155), Field("brand", "string", 80),
    Field("color", "string", 50), Field("unit_cost_usd", "string", 15), Field("unit_price_usd", "string", 15),
    Field("subcategory_key", "int"), Field("category_key", "int"),
]

# Bronze customer columns in file order with their length limits.
CUSTOMER_FIELDS = [
    Field("customer_key", "int"), Field("gender", "string", 50), Field("name", "string", 50),
    Field("city", "string", 50), Field("state_code", "string", 10), Field("state", "string", 50),
    Field("zip_code", "string", 20), Field("country", "string", 50), Field("continent", "string", 50),
    Field("birthday", "date"), Field("start_date", "date"), Field("end_date", "date"), Field("is_active", "int"),
]


def load_products_csv(warehouse, path: str, errors_dir: str, max_errors: int = 10) -> DataFrame:
    """Replace ``bronze.erp_products`` by a product CSV loaded by position; returns the new table.

    Rejected rows go to ``errors_dir``. With more than ``max_errors`` of them the load fails
    and the table keeps its previous rows.
    """
    load = load_csv_by_position(warehouse.spark, path, PRODUCT_FIELDS, max_errors=max_errors, errors_dir=errors_dir)
    warehouse.overwrite("bronze", "erp_products", load.accepted)
    return warehouse.read("bronze", "erp_products")


def load_customers_csv(spark: SparkSession, path: str, encoding: str = "windows-1252", max_errors: int = 10):
    """Bulk load the base customer CSV (Windows-1252) by position; returns accepted and rejected rows."""
    return load_csv_by_position(spark, path, CUSTOMER_FIELDS, encoding=encoding, max_errors=max_errors)


def products_from_source(products: DataFrame) -> DataFrame:
    return products.select(*PRODUCT_COLUMNS)


def customers_as_of(history: DataFrame, day) -> DataFrame:
    """Each customer's version valid on ``day``: start <= day < end (open end allowed).

    Several valid versions resolve to the greatest start date, then the active one,
    then the other columns ascending with NULL first; keys with none are absent.
    """
    valid = history.filter(valid_on(history, day))
    return first_per_group(valid.select(*CUSTOMER_COLUMNS), ["customer_key"],
                           [By("start_date", descending=True), By("is_active", descending=True)])


def customers_as_of_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer snapshot on 2020-06-30 from the type 2 history."""
    return customers_as_of(customer_scd2_load_query(spark, source_dir), dt.date(2020, 6, 30))
