import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_birthday_text, parse_month_day_year
from tillhouse.functions.keys import padded_row_key
from tillhouse.functions.money import money_text_is_valid, parse_money
from tillhouse.functions.text import blank_characters, fold_accents, fold_text
from tillhouse.plans.silver import COUNTRY_RULES, COUNTRY_VALUES, GENDER_RULES, SEASONAL_RULES, STATUS_RULES
from tillhouse.functions.rules import first_match, whole_value_match


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("text,expected", [
    ("$1,234.50", Decimal("1234.50")), (" $1,234.50 ", Decimal("1234.50")), ("-$5.00", Decimal("-5.00")),
    ("0.0", Decimal("0.00")), ("($5.00)", None), ("n/a", None), (None, None), ("$", None), ("9..9", None),
    ("TBD", None), ("1e3", None), ("12.345", Decimal("12.35")), ("-12.345", Decimal("-12.35")),
    ("123456789.00", None), ("12345678.00", Decimal("12345678.00")),
])
def test_parse_money(spark, text, expected):
    assert one_column(spark, [text], "string", parse_money) == [expected]
    assert one_column(spark, [text], "string", money_text_is_valid) == [expected is not None]


def test_month_day_year_two_digit_pivot(spark):
    got = one_column(spark, ["12/15/00", "5/13/06", "4/14/49", "3/8/50", "1/1/99", "1/1/2010", "2/30/2020",
                             " 1/1/2010", None, "2010-01-01"], "string", parse_month_day_year)
    assert got == [dt.date(2000, 12, 15), dt.date(2006, 5, 13), dt.date(2049, 4, 14), dt.date(1950, 3, 8),
                   dt.date(1999, 1, 1), dt.date(2010, 1, 1), None, None, None, None]


def test_birthday_text(spark):
    got = one_column(spark, ["1/5/1990", "1990-01-05", "", "unknown", None, "1/5/90", "1990-1-5"], "string",
                     parse_birthday_text)
    assert got == [dt.date(1990, 1, 5), dt.date(1990, 1, 5), None, None, None, None, None]


def test_padded_row_key(spark):
    df = spark.createDataFrame([(12, 3), (12345678, 1), (None, 1), (5, None), (-5, 1)], "o long, l int")
    got = [r[0] for r in df.select(padded_row_key("o", "l")).collect()]
    assert got == ["0000012_003", "12345678_001", None, None, "-000005_001"]


def test_fold_text(spark):
    # made-up names for the test
    got = one_column(spark, ["Zoë O'Brien-Šťastná", "Łódź ø ß", "x" * 120, "�abc", None], "string", fold_text)
    assert got == ["Zoe OBrien Stastna", "Łodz ø ß", "x" * 100, "�abc", None]


def test_fold_accents_and_blanking(spark):
    assert one_column(spark, ["Île-de-France", "Thüringen"], "string", fold_accents) == ["Ile-de-France", "Thuringen"]
    assert one_column(spark, ["Rhône-Alpes é ü É"], "string", lambda c: blank_characters(c, "éü")) == \
        ["Rhône-Alpes     É"]


def test_ordered_rules(spark):
    gender = one_column(spark, ["Male", "M", "male", " Female", "f", "Unknown", None], "string",
                        lambda c: first_match(c, GENDER_RULES, "N/A"))
    assert gender == ["Male", "Male", "Male", "N/A", "Female", "N/A", "N/A"]
    seasonal = one_column(spark, ["Y", "N", " No", "y", "N/A", "unknown", None, "Yes"], "string",
                          lambda c: first_match(c, SEASONAL_RULES, "N/A"))
    assert seasonal == ["Yes", "No", "No", "Yes", "No", "No", "N/A", "Yes"]
    status = one_column(spark, ["Inactive", "yes", "no", "Active", "other", None], "string",
                        lambda c: first_match(c, STATUS_RULES, "N/A"))
    assert status == ["Active", "Active", "Inactive", "Active", "N/A", "N/A"]
    country = one_column(spark, ["CAN", "itl", "UK", "uk ", "US", "USA", "Australia", "Deutschland", None],
                         "string", lambda c: first_match(c, COUNTRY_RULES, c))
    assert country == ["Canada", "Italy", "United Kingdom", "United Kingdom", "United States", "United States",
                       "United States", "Deutschland", None]
    whole = one_column(spark, ["CAN", " uk ", "U.S.", "Australia", "usa", None], "string",
                       lambda c: whole_value_match(c, COUNTRY_VALUES, c))
    assert whole == ["Canada", "United Kingdom", "U.S.", "Australia", "United States", None]
