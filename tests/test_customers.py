"""Moves and purchase scores on rows written by hand. All customers are made up for the test."""

from datetime import date

from tillhouse.plans.customers import customer_change_churn, customer_value_segments
from tillhouse.schemas import CUSTOMER_DDL


def version(key, start, end, city, state="S", zip_code="1", country="USA", active=1):
    return (key, "F", "Ann", city, "S", state, zip_code, country, "K", date(1980, 1, 1), start, end, active)


def test_moves_by_month(spark):
    jan, feb, mar = date(2020, 1, 1), date(2020, 2, 10), date(2020, 3, 5)
    rows = [
        version(1, jan, feb, "Köln"), version(1, feb, mar, " KOLN "), version(1, mar, None, "Bonn"),  # spelling, then a move
        version(2, jan, feb, "A", country="us"), version(2, feb, None, "A", country="United States "),  # an alias
        version(3, jan, feb, "A", country="Aus"), version(3, feb, None, "B", country="UK"),  # a move abroad
        version(4, jan, feb, None), version(4, feb, mar, "A"), version(4, mar, None, " "),  # gaps filled and made
        version(5, jan, feb, "A"), version(5, feb, feb, "Z"), version(5, feb, None, "A"),  # a version of no length
        version(6, jan, feb, "A"), version(6, feb, None, "B", active=0), version(6, feb, None, "A"),  # the active one counts
        version(7, jan, feb, "A"), version(7, feb, date(2020, 2, 20), "B"), version(7, date(2020, 2, 20), None, "C"),
    ]
    found = customer_change_churn(spark.createDataFrame(rows, CUSTOMER_DDL)).collect()
    assert sorted(map(tuple, found)) == [(date(2020, 2, 1), 2, 1), (date(2020, 3, 1), 1, 0)]


def test_scores_are_fifths_and_ties_share_them(spark):
    schema = "customer_key long, last_order_date date, orders long, spend_usd decimal(38,2)"
    spends = [None, None, 1, 2, 2, 2, 3]
    rows = spark.createDataFrame([(i, date(2020, 1, 1), i, s) for i, s in enumerate(spends)], schema.replace(
        "decimal(38,2)", "int"))
    for row in customer_value_segments(rows).collect():
        i = row["customer_key"]
        worse = sum((s or 0) < (spends[i] or 0) for s in spends)
        assert (row["recency_score"], row["frequency_score"], row["spend_score"]) == (1, 1 + 5 * i // 7, 1 + 5 * worse // 7)
    assert customer_value_segments(spark.createDataFrame([], schema)).collect() == []
