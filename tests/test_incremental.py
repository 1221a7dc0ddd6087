"""The set-based appends against a file-by-file model of the load."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillhouse.plans.bronze import largest_row_keys, plan_sales_append, sales_incremental_anti_join_query
from tillhouse.operators.incremental import first_seen_plan
from tillhouse.plans.bronze import keyed_sales_lines
from tillhouse.schemas import BRONZE_SALES_COLUMNS, SALES_EXTRACT_COLUMNS
from tillhouse.plans.bronze import load_sales_extracts

EXTRACT_DDL = ("extract_file string, landed_at timestamp_ntz, order_number bigint, line_item int, order_date date, "
               "delivery_date date, customer_key bigint, store_key bigint, product_key bigint, quantity int, "
               "currency_code string")
DAY = dt.date(2020, 1, 1)


def row_key(o, li):
    if o is None or li is None:
        return None
    return f"{o:07d}_{li:03d}"


def file_by_file(rows):
    """Walk the files in landing order, reading the table's largest key before each file."""
    files = {}
    for r in rows:
        files.setdefault((r[1], r[0]), []).append(r)
    table = []
    for f in sorted(files):
        keys = [t[-1] for t in table if t[-1] is not None]
        mark = max(keys) if keys else None
        for r in files[f]:
            k = row_key(r[2], r[3])
            if mark is None or (k is not None and k > mark):
                table.append(tuple(r[2:]) + (k,))
    return sorted(table, key=repr)


line = st.tuples(
    st.integers(0, 5),  # file index
    st.one_of(st.none(), st.integers(1, 40), st.just(12345678)),  # order number (NULL and 8 digits included)
    st.one_of(st.none(), st.integers(1, 3)),  # line item
    st.one_of(st.none(), st.integers(-1, 5)),  # quantity
)


def make_rows(lines):
    rows = []
    for i, o, li, q in lines:
        landed = dt.datetime(2020, 1 + i % 2, 1 + (i % 3), 3, 0) + dt.timedelta(minutes=i)
        rows.append((f"sales_{i % 4}.csv", landed, o, li, DAY, None, 7, 1, 9, q, "USD"))
    return rows


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=30))
def test_high_water_mark_equals_file_by_file_walk(spark, lines):
    rows = make_rows(lines)
    df = spark.createDataFrame(rows, EXTRACT_DDL)
    got = sorted((tuple(r) for r in plan_sales_append(df).appended.select(*BRONZE_SALES_COLUMNS).collect()), key=repr)
    assert got == file_by_file(rows)


def first_seen_model(rows):
    """Each key once: the earliest file holding it, then quantity and the other columns, NULL first."""
    best = {}
    for r in rows:
        k = row_key(r[2], r[3])
        if k is None:
            continue
        data = r[2:]
        rank = (r[1], r[0], (r[9] is not None, r[9]), tuple((v is not None, v) for v in data))
        if k not in best or rank < best[k][0]:
            best[k] = (rank, (k,) + tuple(data))
    return sorted((v for _, v in best.values()), key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=30))
def test_first_seen_append_keeps_each_key_once(spark, lines):
    rows = make_rows(lines)
    df = keyed_sales_lines(spark.createDataFrame(rows, EXTRACT_DDL))
    ties = ["quantity"] + [c for c in SALES_EXTRACT_COLUMNS if c != "quantity"]
    got = first_seen_plan(df, file_col="extract_file", landed_col="landed_at", key_col="row_key", tie_cols=ties)
    got = sorted((tuple(r) for r in got.select("row_key", *SALES_EXTRACT_COLUMNS).collect()), key=repr)
    assert got == first_seen_model(rows)


def extract(spark, *files):
    """Lines of one order each, from files given as (name, day landed, order numbers)."""
    return spark.createDataFrame([(name, dt.datetime(2020, 1, day), o, 1, DAY, None, 7, 1, 9, 1, "USD")
                                  for name, day, orders in files for o in orders], EXTRACT_DDL)


def loaded_orders(df):
    return sorted((r["order_number"] for r in df.collect()), key=lambda o: (o is not None, o))


def test_anti_join_query_on_landed_tables(spark, smallest):
    df = sales_incremental_anti_join_query(spark, smallest)
    assert df.count() == df.select("row_key").distinct().count()
    assert df.filter("row_key is null").count() == 0


def test_largest_keys_compare_like_text(spark):
    keys = [(9_999_999, 1), (10_000_000, 999), (5, 1000), (5, 2), (None, 3), (-5, 1)]
    rows = [(f"sales_{i // 2}.csv", dt.datetime(2020, 1, 1), o, li, DAY, None, 7, 1, 9, 1, "USD") for i, (o, li) in enumerate(keys)]
    lines = keyed_sales_lines(spark.createDataFrame(rows, EXTRACT_DDL))
    found = {r["extract_file"]: r["row_key"] for r in largest_row_keys(lines).collect()}
    assert found == {"sales_0.csv": "9999999_001", "sales_1.csv": "0000005_1000", "sales_2.csv": "-000005_001"}


def test_lines_are_not_shuffled_to_meet_the_marks_of_their_files(spark, smallest, capsys):
    extract = spark.read.parquet(f"{smallest}/pos_sales_extract.parquet")
    plan_sales_append(extract).appended.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
