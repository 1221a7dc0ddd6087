"""Versions of order lines on rows written by hand, loaded at once and in parts."""

from datetime import date, datetime

from tillhouse.plans.runs import new_warehouse
from tillhouse.plans.sales_lines import line_versions, load_line_history
from tillhouse.schemas import SALES_EXTRACT_DDL


def line(day, order, quantity, item=1, currency="USD"):
    return (order, item, date(2020, 1, 1), None, 1, 1, 1, quantity, currency, datetime(2020, 1, day), f"sales_{day}.csv")


def test_versions_do_not_depend_on_the_loads(spark):
    rows = [line(1, 1, 5), line(2, 1, 5), line(3, 1, 6), line(4, 1, 5), line(4, 1, 9),  # a re-send, changes, a return
            line(2, 2, None), line(3, 2, None), line(4, 2, 1), line(1, 3, 1), line(2, 3, 1, currency="usd"),
            line(1, None, 1), line(1, 4, 1, item=None)]
    schema = f"{SALES_EXTRACT_DDL}, landed_at timestamp_ntz, extract_file string"
    expected = [(1, 1, 5, 1, 3), (1, 2, 6, 3, 4), (1, 3, 5, 4, None), (2, 1, None, 2, 4), (2, 2, 1, 4, None),
                (3, 1, 1, 1, 2), (3, 2, 1, 2, None)]

    def plain(df):
        return sorted((r["order_number"], r["version"], r["quantity"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                      for r in df.collect())

    extract = spark.createDataFrame(rows, schema)
    assert plain(line_versions(extract)) == expected
    warehouse = new_warehouse(spark)
    load_line_history(warehouse, extract.filter("day(landed_at) <= 2"))
    assert plain(load_line_history(warehouse, extract)) == expected
    assert plain(load_line_history(warehouse, extract.filter("day(landed_at) >= 3"))) == expected
