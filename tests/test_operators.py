import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillhouse.operators.dedup import first_per_group, keep_max_with_ties
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ordering import By, asc
from tillhouse.operators.quarantine import append_findings


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_rows_is_a_global_row_number(spark, partitions):
    rows = [(i % 7, None if i % 5 == 0 else f"n{i % 11}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    out = number_rows(df, asc("a", "b", "c"), "sk", partitions=partitions).collect()
    assert sorted(r["sk"] for r in out) == list(range(1, 301))
    by_key = sorted(out, key=lambda r: r["sk"])
    expected = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))
    assert [(r["a"], r["b"], r["c"]) for r in by_key] == expected


def test_number_rows_start(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "a int")
    out = number_rows(df, asc("a"), "id", start=11).orderBy("id").collect()
    assert [(r["id"], r["a"]) for r in out] == [(11, 1), (12, 2), (13, 3)]


def test_first_per_group_descending_nulls_last_and_ties(spark):
    d = dt.date
    rows = [(1, d(2020, 1, 1), d(2020, 2, 1), "b"), (1, d(2020, 1, 1), d(2020, 2, 1), "a"),
            (1, None, d(2021, 1, 1), "z"), (2, None, None, "x"), (2, None, d(2019, 1, 1), "y"),
            (None, d(2020, 1, 1), None, "n")]
    df = spark.createDataFrame(rows, "k int, c date, u date, v string")
    got = {r["k"]: r["v"] for r in first_per_group(df, ["k"], [By("c", True), By("u", True)]).collect()}
    assert got == {1: "a", 2: "y", None: "n"}


def test_keep_max_with_ties_keeps_all_ties_and_all_null_groups(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d"), (2, None, "e"), (3, None, "f"), (3, 1, "g")]
    df = spark.createDataFrame(rows, "k int, c int, v string")
    got = sorted(r["v"] for r in keep_max_with_ties(df, ["k"], "c").collect())
    assert got == ["a", "b", "d", "e", "g"]


def test_append_findings_never_repeats_a_finding(spark):
    schema = "business_key bigint, field_name string, field_value string, error_reason string"
    found = spark.createDataFrame([(1, "F", None, "r"), (1, "F", None, "r"), (2, "F", "x", "r")], schema)
    first = append_findings(None, found, dt.date(2025, 1, 31))
    assert sorted(r["quarantine_id"] for r in first.collect()) == [1, 2]
    again = spark.createDataFrame([(1, "F", None, "r"), (3, "F", "y", "r")], schema)
    second = append_findings(first, again, dt.date(2025, 2, 1)).collect()
    assert [(r["quarantine_id"], r["business_key"]) for r in second] == [(3, 3)]
