"""Each kind of bad row shows up in the report of its layer."""

from tillhouse.plans.checks import bronze_quality_report_query
from tillhouse.sources.landed import LANDED_TABLES


def test_bad_rows_are_reported(spark, smallest, tmp_path):
    # made-up defects: every customer, product and sale of the copy gets them
    changed = {
        "crm_customers": {"zip_code": "'12#4'", "country": "'Fr@nce'", "continent": "'Euro/pe'"},
        "erp_products": {"product_name": "'Pen\\n'", "unit_cost_usd": "' 0.0'"},
        "pos_sales_extract": {"order_date": "cast(null as date)", "delivery_date": "cast(null as date)", "store_key": "-1L",
                              "product_key": "-1L"},
    }
    rows = {}
    for name in LANDED_TABLES:
        table = spark.read.parquet(f"{smallest}/{name}.parquet")
        if name in changed:
            table = table.limit(50).selectExpr(*(f"{changed[name].get(c, c)} as {c}" for c in table.columns))
            rows[name] = table.count()
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r["table_name"], r["check_name"]): r["violations"]
             for r in bronze_quality_report_query(spark, str(tmp_path)).collect()}
    for check in ("nonstandard_zip_code", "nonstandard_country", "nonstandard_continent"):
        assert found["crm_customers", check] == rows["crm_customers"]
    for check in ("nonstandard_name", "cost_zero_text"):
        assert found["erp_products", check] == rows["erp_products"]
    sales = found["pos_sales", "null_order_date"]
    assert sales > 0
    assert all(found["pos_sales", c] == sales for c in ("null_delivery_date", "store_key_negative", "product_key_negative"))
