"""The revenue forecast on straight lines, gaps and the landed tables."""

import os
from datetime import date

import pytest

from tillhouse.plans.reports import revenue_forecast, revenue_forecast_query

TRENDS = "month date, store_country string, revenue_usd decimal(38,2)"


def test_a_steady_rise_goes_on(spark):
    def months(first, last):
        return [date(m // 12, m % 12 + 1, 1) for m in range(first * 12, last * 12 + 12)]
    rows = [(m, None, 100 * i) for i, m in enumerate(months(2020, 2024))]
    rows += [(date(2023, 12, 1), "once", 50), (date(2024, 3, 1), "new", 5)]
    trends = spark.createDataFrame([(m, c, str(r)) for m, c, r in rows], TRENDS.replace("decimal(38,2)", "string")).selectExpr(
        "month", "store_country", "cast(revenue_usd as decimal(38,2)) revenue_usd")
    found = {(r["month"], r["store_country"]): tuple(r)[2:] for r in revenue_forecast(trends).collect()}
    assert len(found) == 48 and not any(country == "new" for _, country in found)
    assert found[date(2024, 2, 1), None] == (4900, 3700, 4900)
    assert found[date(2025, 12, 1), None] == (None, 5900, 7100)
    assert found[date(2024, 12, 1), "once"] == (0, 50, 50)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_the_year_before(spark, data_root, folder):
    rows = revenue_forecast_query(spark, os.path.join(data_root, folder)).filter("year(month) = 2024").collect()
    assert sum(abs(r["forecast_usd"] - r["actual_usd"]) for r in rows) <= sum(
        abs(r["last_year_usd"] - r["actual_usd"]) for r in rows)
