"""The point-in-time fact on rows written by hand."""

from datetime import date

from tillhouse.plans.gold import StarSchema

CUSTOMERS = ("customer_key long, customer_surrogate_key long, customer_startdate date, customer_enddate date, "
             "customer_country string, customer_continent string, customer_name string")
SALES = "row_key string, customer_key long, order_date date"


def picked(spark, versions, sales):
    star = StarSchema(spark, bronze=object())
    star.__dict__["dim_customers"] = spark.createDataFrame(
        [(key, n, start, end, "c", "k", f"version {n}") for n, (key, start, end) in enumerate(versions, 1)], CUSTOMERS)
    rows = star._with_customers(spark.createDataFrame(sales, SALES)).collect()
    assert len(rows) == len(sales)
    return {r["row_key"]: r["customer_surrogate_key"] for r in rows}


def test_each_sale_takes_the_version_of_its_date(spark):
    def d(day):
        return date(2020, 1, day)
    versions = [(1, d(5), d(10)), (1, d(10), None), (1, d(8), d(20)),  # 1, 2 and 3 overlap
                (2, d(5), d(7)), (2, d(9), None),  # 4 and 5 leave a gap
                (3, d(5), None), (3, d(5), None),  # 6 and 7 start together
                (4, None, None), (None, d(1), None)]
    sales = [("before", 1, d(1)), ("first", 1, d(5)), ("overlap", 1, d(8)), ("later", 1, d(10)), ("after", 1, d(25)),
             ("gap", 2, d(7)), ("past gap", 2, d(9)), ("tie", 3, d(6)), ("no start", 4, d(6)), ("unknown", 5, d(6)),
             ("no date", 1, None)] + [(f"nobody {i}", None, d(6)) for i in range(50)]
    found = picked(spark, versions, sales)
    assert {k: v for k, v in found.items() if not k.startswith("nobody")} == {
        "before": 1, "first": 1, "overlap": 3, "later": 2, "after": 2, "gap": None, "past gap": 5, "tie": 6,
        "no start": None, "unknown": None, "no date": None}
    assert {v for k, v in found.items() if k.startswith("nobody")} == {None}


def test_one_very_common_customer(spark):
    sales = [(str(i), 1, date(2020, 1, 1 + i % 28)) for i in range(2000)]
    found = picked(spark, [(1, date(2020, 1, 1), date(2020, 1, 15)), (1, date(2020, 1, 15), None)], sales)
    assert all(found[key] == (1 if day.day < 15 else 2) for key, _, day in sales)
