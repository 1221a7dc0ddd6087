import math

from tillhouse.operators.quality import nan_to_null, preview_rows, rows_with_duplicate_keys
from tillhouse.sources.csv_files import Field, load_csv_by_header


def test_csv_by_header_ignores_column_order(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("Line Item,Order Number,Extra\n2,1001,x\n1,1002,y\n")
    df = load_csv_by_header(spark, str(path), {"Order Number": Field("order_number", "bigint"),
                                                "Line Item": Field("line_item", "int"),
                                                "Quantity": Field("quantity", "int")})
    assert sorted(tuple(r) for r in df.collect()) == [(1001, 2, None), (1002, 1, None)]


def test_rows_with_duplicate_keys_and_preview(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k int, v string")
    assert sorted(r["v"] for r in rows_with_duplicate_keys(df, ["k"]).collect()) == ["a", "b"]
    assert [r["v"] for r in preview_rows(df, 2, ["v"]).collect()] == ["a", "b"]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"), 1), (2.5, 2)], "x double, y int")
    rows = nan_to_null(df).orderBy("y").collect()
    assert rows[0]["x"] is None and rows[1]["x"] == 2.5 and not math.isnan(rows[1]["x"])
