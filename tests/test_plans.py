"""Plan shapes the jobs rely on at scale, read from Spark's physical plans."""

import pytest

from tillhouse.plans import bronze, checks, gold, reports, silver


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    silver.silver_customers_query, silver.silver_products_query, silver.silver_stores_query,
    gold.dim_products_query, gold.fact_sales_point_in_time_query, reports.product_performance_query,
    checks.bronze_quality_report_query, bronze.sales_incremental_load_query, bronze.customer_scd2_load_query,
])
def test_no_python_in_the_plan(spark, smallest, query):
    plan = physical_plan(query(spark, smallest))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_reports_join_only_what_they_read(spark, smallest):
    plan = physical_plan(reports.product_performance_query(spark, smallest))
    for unread in ("customer_startdate", "exchange_value"):
        assert unread not in plan


def test_no_report_writes_a_copy_of_the_sales(spark, smallest):
    before = {t.name for t in spark.catalog.listTables()}
    reports.customer_behavior_query(spark, smallest)
    assert {t.name for t in spark.catalog.listTables()} == before


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, smallest):
    plan = physical_plan(checks.doubled_state_code_check_query(spark, smallest))
    assert "ReadSchema: struct<state_code:string>" in plan
    assert "IsNotNull(state_code)" in plan


def test_reports_do_not_shuffle_the_sales_by_product(spark, smallest):
    """The plan broadcasts the product lookup from the start, whatever is known at run time."""
    for query in (reports.product_performance_query, reports.net_returns_query):
        initial = physical_plan(query(spark, smallest))
        assert "_p_key" in initial and "hashpartitioning(product_key" not in initial and "hashpartitioning(_p_key" not in initial
