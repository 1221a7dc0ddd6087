"""Loads that must neither lose nor double rows. All values are made up for the tests."""

import pytest

from tillhouse.functions.money import money_text_is_valid, parse_money
from tillhouse.functions.text import accent_table
from tillhouse.operators.quarantine import append_findings
from tillhouse.plans.checks import nonstandard_characters
from tillhouse.sources.csv_files import Field, load_csv_by_header, load_csv_by_position, write_csv
from tillhouse.sources.documents import html_table_rows, json_array_records


def test_quoted_line_breaks_and_empty_text_survive(spark, tmp_path):
    rows = [(1, "two\nlines"), (2, ""), (3, None), (4, 'says "hi", then\nleaves')]
    write_csv(spark.createDataFrame(rows, "id long, note string").repartition(2), f"file://{tmp_path}/notes")
    load = load_csv_by_position(spark, f"file://{tmp_path}/notes", [Field("id", "bigint"), Field("note")])
    assert load.rejected_count == 0 and sorted(map(tuple, load.accepted.collect())) == rows
    named = load_csv_by_header(spark, f"file://{tmp_path}/notes", {"note": Field("note"), "id": Field("id", "bigint")})
    assert sorted((r["id"], r["note"]) for r in named.collect()) == rows


def test_a_damaged_body_fails_the_load(spark):
    fields = [("a", "a", "bigint")]
    bodies = spark.createDataFrame([('[{"a": 1}]',), (None,), ("[]",)], "body string")
    assert [r["a"] for r in json_array_records(bodies, "body", fields).collect()] == [1]
    with pytest.raises(Exception, match="not a JSON array"):
        json_array_records(spark.createDataFrame([('[{"a": 1',)], "body string"), "body", fields).collect()


def test_ragged_html_rows_can_be_read(spark):
    page = ("<table class='t'><tr><th>A</th><th>B</th></tr><tr><td>1</td><td>2</td></tr><tr><td>3</td></tr></table>")
    rows = html_table_rows(spark.createDataFrame([(page,)], "html string"), "html", "t", [("A", "a"), ("B", "b"), ("C", "c")])
    assert [(r["_ragged"], r["a"], r["b"], r["c"]) for r in rows.collect()] == [(False, "1", "2", None), (True, "3", None, None)]


def test_patterns_cover_the_whole_text(spark):
    names = spark.createDataFrame([("Foo",), ("Foo\n",)], "name string")
    assert [r["value"] for r in nonstandard_characters(names, "t", ["name"]).collect()] == ["Foo\n"]
    money = spark.createDataFrame([("99999999.995",), ("5.00",), ("5\n",)], "t string")
    assert [tuple(map(str, r)) for r in money.select(money_text_is_valid("t"), parse_money("t")).collect()] == [
        ("False", "None"), ("True", "5.00"), ("False", "None")]


def test_accents_fold_in_every_plane():
    table = dict(zip(*accent_table()))
    assert table["\u00e9"] == "e" and table["\U0001109a"] == "\U00011099"


def test_the_first_quarantine_run_keeps_repeats(spark):
    import datetime as dt
    found = spark.createDataFrame([(1, "f", "v", "r")] * 2 + [(2, "f", None, "r")],
                                  "business_key long, field_name string, field_value string, error_reason string")
    first = append_findings(None, found, dt.date(2025, 1, 1), repeats=True)
    assert first.count() == 3
    assert append_findings(first, found, dt.date(2025, 1, 2), repeats=True).count() == 0
