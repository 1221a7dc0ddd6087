from datetime import date

import pytest

from tillhouse.plans.bronze import (
    PRODUCT_FIELDS, category_records, scrape_currency_pages, subcategory_records,
)
from tillhouse.sources.csv_files import (
    Field, MissingColumns, TooManyRejectedRows, load_csv_by_position, load_csvs_by_header,
)


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_csv_by_position_rejects_conversion_and_length(spark, tmp_path):
    long_name = "x" * 156
    # made-up product rows for the test, including deliberately broken ones
    write(tmp_path / "p.csv", "Key,Name,Brand,Color,Cost,Price,Sub,Cat\n"
          '1,"Lamp, ""large""",Acme,Grey,"$1,234.50 ",$2.00,101,1\n'
          f"2,{long_name},Acme,Red,$1.00,$2.00,101,1\n"
          "abc,Chair,Acme,Red,$1.00,$2.00,101,1\n"
          "4,,Acme,,$1.00,$2.00,,1\n")
    load = load_csv_by_position(spark, str(tmp_path / "p.csv"), PRODUCT_FIELDS)
    rows = {r["product_key"]: r for r in load.accepted.collect()}
    assert set(rows) == {1, 4}
    assert rows[1]["product_name"] == 'Lamp, "large"' and rows[1]["unit_cost_usd"] == "$1,234.50 "
    assert rows[4]["product_name"] is None and rows[4]["subcategory_key"] is None
    assert load.rejected_count == 2


def test_csv_load_fails_above_max_errors(spark, tmp_path):
    lines = "".join(f"k{i},n,b,c,1,2,3,4\n" for i in range(11))
    write(tmp_path / "bad.csv", "h1,h2,h3,h4,h5,h6,h7,h8\n" + lines)
    with pytest.raises(TooManyRejectedRows):
        load_csv_by_position(spark, str(tmp_path / "bad.csv"), PRODUCT_FIELDS, max_errors=10)
    ok = load_csv_by_position(spark, str(tmp_path / "bad.csv"), PRODUCT_FIELDS, max_errors=11)
    assert ok.rejected_count == 11 and ok.accepted.count() == 0


PAGE = """<html><body>
<table class="ui table summary"><tr><th>Metric</th></tr><tr><td>decoy</td></tr></table>
<table class='ui celled striped inverted grey table'><thead><tr><th>Currency Key</th><th> Country </th>
<th>Currency Name</th><th>ISO Code</th><th>Currency Symbol</th><th>Active Status</th><th>Decimal Digits</th></tr>
</thead><tbody>
<tr><td>1</td><td> Euro Area &amp; Co </td><td><b>Euro</b></td><td>EUR</td><td>€</td><td>TRUE</td><td>2</td></tr>
<tr><td>2</td><td>Sweden</td><td>Krona</td><td>SEK</td><td>kr</td><td>TRUE</td></tr>
<tr><td>3</td><td>A &lt;b&gt;</td><td>X</td><td>XXXX</td><td>x</td><td>Yes</td><td>2</td></tr>
</tbody></table></body></html>"""


def test_currency_table_from_latest_good_page(spark):
    import datetime as dt
    pages = spark.createDataFrame([
        ("u", 200, dt.datetime(2020, 1, 1), PAGE),
        ("v", 200, dt.datetime(2020, 1, 1), PAGE.replace("Euro", "Greater url")),
        ("u", 500, dt.datetime(2021, 1, 1), "<html>Bad Gateway</html>"),
        ("u", 200, dt.datetime(2019, 1, 1), PAGE.replace("Euro", "Old")),
    ], "url string, status int, fetched_at timestamp_ntz, html string")
    scrape = scrape_currency_pages(pages)
    rows = scrape.rows.orderBy("currency_key").collect()
    assert [tuple(r) for r in rows] == [
        ("1", " Euro Area & Co ", "Euro", "EUR", "€", "TRUE", "2"),
        ("3", "A <b>", "X", "XXXX", "x", "Yes", "2"),
    ]
    assert scrape.ragged.count() == 1
    assert scrape.latest_failed.count() == 1


def test_json_arrays(spark):
    import datetime as dt
    body = ('[{"SubcategoryKey": 205.0, "Subcategory": 7, "CategoryKey": "2", "ProductCount": 11.0, '
            '"AvgUnitPrice": 12.345, "CreatedDate": "2014-06-01T00:00:00.000", "UpdatedDate": null}, {}]')
    responses = spark.createDataFrame([
        ("u", 200, dt.datetime(2020, 1, 1), body), ("u", 503, dt.datetime(2021, 1, 1), "Service Unavailable"),
    ], "url string, status int, fetched_at timestamp_ntz, body string")
    recs = subcategory_records(responses).collect()
    assert len(recs) == 2
    r = recs[0] if recs[0]["subcategory_key"] is not None else recs[1]
    assert (r["subcategory_key"], r["subcategory"], r["category_key"], r["product_count"]) == (205, "7", 2, 11)
    assert str(r["avg_unit_price"]) == "12.35" and r["created_date"] == dt.date(2014, 6, 1)
    files = spark.createDataFrame([
        ("a.json", dt.datetime(2020, 1, 1), '[{"cat key": 1, "cat": " Audio ", "mgr": 7, '
                                            '"Created": "2018-12-24T15:32:35.000"}]'),
        ("b.json", dt.datetime(2019, 1, 1), '[{"cat key": 9}]'),
    ], "file_name string, landed_at timestamp_ntz, body string")
    cats = category_records(files).collect()
    assert [(c["category_key"], c["category_name"], c["category_manager"]) for c in cats] == [(1, " Audio ", "7")]
    assert cats[0]["created_date"] == dt.datetime(2018, 12, 24, 15, 32, 35)


def test_a_file_without_a_needed_column_fails_the_load(spark, tmp_path):
    fields = [Field("a", "int"), Field("b", "string"), Field("c", "date")]
    (tmp_path / "1.csv").write_text('a,b,c\n12.0,"x\ny",2020-01-31\nNaN,,\n')
    (tmp_path / "2.csv").write_text('c,extra,a,b\n,7,3,NaN\n')
    rows = load_csvs_by_header(spark, [str(tmp_path)], fields).collect()
    assert sorted(map(tuple, rows), key=str) == [(12, "x\ny", date(2020, 1, 31)), (3, "NaN", None), (None, None, None)]
    (tmp_path / "3.csv").write_text("a,b\n1,2\n")
    with pytest.raises(MissingColumns):
        load_csvs_by_header(spark, [str(tmp_path)], fields)


def test_files_without_line_breaks_are_split_among_tasks(spark, tmp_path):
    # made-up rows for the test
    fields = [Field("a", "int"), Field("b", "string")]
    (tmp_path / "1.csv").write_text("b,a\n" + "".join(f'"say ""{i}""",{i}.0\n' for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = load_csvs_by_header(spark, [str(tmp_path)], fields)
        assert rows.rdd.getNumPartitions() > 1
        assert rows.distinct().count() == 20_000 and rows.filter("b = concat('say \"', a, '\"')").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_each_number_is_rewritten_once(spark, tmp_path):
    # made-up rows for the test
    fields = [Field("a", "int"), Field("b", "bigint"), Field("c", "date")]
    (tmp_path / "1.csv").write_text('b,a,c\n12.00,7,2020-01-31\nNaN,NaN.0,NaN\n,"",\n12.00,7,2020-01-31\n')
    rows = load_csvs_by_header(spark, [str(tmp_path)], fields)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 2
    assert sorted(map(tuple, rows.collect()), key=str) == [(7, 12, date(2020, 1, 31))] * 2 + [(None, None, None)] * 2
