"""Access to the landed source tables: one Parquet table per source.

The landed tables are what arrives before any loading: sales extract lines, the
base customer file and change files, category files, API responses, fetched
currency pages, and copies of other databases' tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "pos_sales_extract", "crm_customers", "crm_customer_changes", "pos_stores", "erp_products",
    "erp_category_files", "erp_subcategory_responses", "fin_currency_pages", "fin_exchange_rates",
    "etl_run_log",
)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Landed:
    """Lazy accessor for the landed tables of one folder: ``Landed(spark, folder).pos_stores``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return self.table(name)
        raise AttributeError(name)
