"""Order lines that came more than once. All lines are made up for the tests."""

import datetime as dt

import pytest

DDL = ("extract_file string, landed_at timestamp_ntz, order_number bigint, line_item int, order_date date, delivery_date date, "
       "customer_key bigint, store_key bigint, product_key bigint, quantity int, currency_code string")


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    def line(day, order, item, quantity=1, currency="EUR"):
        return (f"sales_{day}.csv", dt.datetime(2020, 1, day), order, item, dt.date(2020, 1, 1), None, 7, 0, 9, quantity, currency)

    rows = [line(1, 1, 1), line(2, 1, 1), line(1, 2, 1), line(3, 2, 1, None), line(2, 2, 1, 2), line(1, 3, 1), line(1, 3, 1, 1, "eur"),
            line(1, 4, 1), line(1, 5, None), line(2, 5, None)]
    folder = str(tmp_path_factory.mktemp("landed"))
    spark.createDataFrame(rows, DDL).write.parquet(f"{folder}/pos_sales_extract.parquet")
    return folder


def test_a_larger_input_is_dealt_over_more_partitions(spark, monkeypatch):
    from tillhouse.operators import joins
    monkeypatch.setattr(joins, "BYTES_TOGETHER", 1000)
    assert joins.brought_together(spark.range(10_000), ["id"]).rdd.getNumPartitions() == 80
