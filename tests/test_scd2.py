"""Type 2 history against a row-by-row model of applying the change feed."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillhouse.plans.bronze import customer_history, customer_history_skip_unchanged, customers_as_of
from tillhouse.schemas import CUSTOMER_COLUMNS, CUSTOMER_DDL

CHANGE_DDL = ("change_file string, line_number int, landed_at timestamp_ntz, customer_key bigint, gender string, "
              "name string, city string, state_code string, state string, zip_code string, country string, "
              "continent string, birthday string")
START = dt.date(2015, 4, 1)


def parse_birthday(text):
    if text is None:
        return None
    for fmt in ("%m/%d/%Y", "%Y-%m-%d"):
        try:
            if fmt == "%m/%d/%Y" and not (text.count("/") == 2 and len(text.split("/")[2]) == 4):
                continue
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return None


def row_by_row(base, changes, skip_unchanged=False):
    history = [list(r) for r in base]
    for c in sorted(changes, key=lambda c: (c[2], c[0], c[1])):
        key, fields = c[3], list(c[4:12]) + [parse_birthday(c[12])]
        eff = c[2].date()
        active = [h for h in history if h[0] == key and h[12] == 1]
        if skip_unchanged and any(h[1:10] == fields for h in active):
            continue
        for h in active:
            h[11], h[12] = eff, 0
        history.append([key] + fields + [eff, None, 1])
    return sorted((tuple(h) for h in history), key=repr)


base_row = st.tuples(st.integers(1, 4), st.sampled_from(["A", "B"]), st.sampled_from([0, 1]))
change = st.tuples(st.integers(0, 2), st.integers(1, 5), st.sampled_from(["A", "B", None]),
                   st.sampled_from(["1/5/1990", "1990-01-05", "unknown", "", None]))


def build(base_rows, change_rows):
    base = []
    for key, city, active in base_rows:
        base.append((key, "M", "Name", city, "NT", "Victoria", "1000", "Australia", "Oceania",
                     dt.date(1990, 1, 5), START, None if active else dt.date(2016, 1, 1), active))
    changes = []
    for i, (f, key, city, bday) in enumerate(change_rows):
        landed = dt.datetime(2017 + f, 7, 27, 4, 0)
        changes.append((f"new_customers_{f}.csv", i + 1, landed, key, "M", "Name", city, "NT", "Victoria",
                        "1000", "Australia", "Oceania", bday))
    return base, changes


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(base_row, max_size=6), st.lists(change, max_size=10))
def test_history_equals_row_by_row(spark, base_rows, change_rows):
    base, changes = build(base_rows, change_rows)
    b = spark.createDataFrame(base, CUSTOMER_DDL)
    c = spark.createDataFrame(changes, CHANGE_DDL)
    got = sorted((tuple(r) for r in customer_history(b, c).select(*CUSTOMER_COLUMNS).collect()), key=repr)
    assert got == row_by_row(base, changes)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(base_row, max_size=6), st.lists(change, max_size=10))
def test_skip_unchanged_equals_row_by_row(spark, base_rows, change_rows):
    base, changes = build(base_rows, change_rows)
    b = spark.createDataFrame(base, CUSTOMER_DDL)
    c = spark.createDataFrame(changes, CHANGE_DDL)
    history, _ = customer_history_skip_unchanged(b, c)
    got = sorted((tuple(r) for r in history.select(*CUSTOMER_COLUMNS).collect()), key=repr)
    assert got == row_by_row(base, changes, skip_unchanged=True)


def test_one_active_version_per_changed_key(spark):
    base, changes = build([(1, "A", 1), (1, "B", 1), (2, "A", 0)], [(0, 1, "B", None), (0, 1, "A", None),
                                                                      (1, 2, "B", None), (2, 5, "A", None)])
    h = customer_history(spark.createDataFrame(base, CUSTOMER_DDL), spark.createDataFrame(changes, CHANGE_DDL))
    active = {r[0]: r[1] for r in h.filter("is_active = 1").groupBy("customer_key").count().collect()}
    assert active == {1: 1, 2: 1, 5: 1}


def test_snapshot_as_of(spark):
    base, changes = build([(1, "A", 1), (3, "A", 1)], [(0, 1, "B", None), (2, 1, "A", None), (1, 2, "B", None)])
    h = customer_history(spark.createDataFrame(base, CUSTOMER_DDL), spark.createDataFrame(changes, CHANGE_DDL))
    snap = {r["customer_key"]: r["city"] for r in customers_as_of(h, dt.date(2018, 12, 31)).collect()}
    # key 1 changed to B in 2017 and back to A in 2019; key 2 is new in 2018; key 3 never changed
    assert snap == {1: "B", 2: "B", 3: "A"}


def test_history_on_landed_tables_equals_row_by_row(spark, smallest):
    from tillhouse.plans.bronze import customer_scd2_load_query, customer_scd2_skip_unchanged_query
    base = [tuple(r) for r in spark.read.parquet(f"{smallest}/crm_customers.parquet").select(*CUSTOMER_COLUMNS)
            .collect()]
    changes = [tuple(r) for r in spark.read.parquet(f"{smallest}/crm_customer_changes.parquet").select(
        "change_file", "line_number", "landed_at", "customer_key", "gender", "name", "city", "state_code", "state",
        "zip_code", "country", "continent", "birthday").collect()]
    for skip, query in ((False, customer_scd2_load_query), (True, customer_scd2_skip_unchanged_query)):
        got = sorted((tuple(r) for r in query(spark, smallest).select(*CUSTOMER_COLUMNS).collect()), key=repr)
        assert got == row_by_row(base, changes, skip_unchanged=skip)
