"""Refreshing the published fact, against a full rebuild and hand-written customer versions."""

import datetime as dt

from tillhouse.operators.numbering import lasting_keys
from tillhouse.plans.bronze import load_sales_extracts

CUTOFF = dt.datetime(2024, 1, 1)


def test_published_rows_keep_their_keys(spark):
    held = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "b", "x"), (7, "gone", "z")], "id long, name string, place string")
    rows = spark.createDataFrame([(1, "new", "q"), (2, "b", "x"), (3, "a", None), (4, "b", "x"), (5, "b", "x"), (6, "b", None)],
                                 "id long, name string, place string")
    keys = {r["id"]: (r["lasting"], r["version"]) for r in lasting_keys(rows, held, "id", ["name", "place"], 7).collect()}
    assert keys == {1: (8, 8), 2: (2, 2), 3: (1, 1), 4: (3, 2), 5: (9, 2), 6: (10, 10)}
