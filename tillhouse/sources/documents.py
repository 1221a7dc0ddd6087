"""Landed documents held as text: JSON array bodies, API responses and HTML pages.

Each landed file or response is one row with its body as text, so parsing runs
in parallel over rows and no document passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_row(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """The single row greatest in ``order_cols`` (a global max of a struct, joined back)."""
    best = df.agg(F.max(F.struct(*order_cols)).alias("_best")).select(
        *[F.col(f"_best.{c}").alias(c) for c in order_cols])
    return df.join(best, [df[c].eqNullSafe(best[c]) for c in order_cols], "left_semi")


def status_gate(responses: DataFrame, status_col: str = "status") -> tuple[DataFrame, DataFrame]:
    """Split landed responses into loadable (status 200) and failed ones."""
    ok = F.col(status_col).eqNullSafe(F.lit(200))
    return responses.filter(ok), responses.filter(~ok)


def json_array_records(df: DataFrame, body_col: str, fields: list[tuple[str, str, str]],
                       keep: list[str] | None = None) -> DataFrame:
    """One row per element of the JSON array in ``body_col``.

    ``fields`` lists ``(json_key, column, spark_type)``. Every key is read as text
    first, so a number in a text field keeps its decimal text and an integer
    written as ``11.0`` can still become 11; then each column is converted with
    ``try_cast`` (through a decimal for integers). A missing key or JSON null is NULL.
    A NULL body has no records; one that does not parse as an array fails the query, so a
    damaged file never replaces a good table with an empty one.
    """
    read_schema = T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k, _, _ in fields]))
    records = F.from_json(F.col(body_col), read_schema)
    damaged = F.raise_error(F.concat(F.lit(f"{body_col} is not a JSON array: "), F.substring(body_col, 1, 80)))
    exploded = df.select(*[F.col(c) for c in (keep or [])],
                         F.explode(F.when(F.col(body_col).isNotNull() & records.isNull(), damaged).otherwise(records))
                         .alias("_rec"))
    out = []
    for key, name, dtype in fields:
        raw = F.col("_rec").getField(key)
        out.append(convert_text(raw, dtype).alias(name))
    return exploded.select(*[F.col(c) for c in (keep or [])], *out)


def convert_text(raw: Column, dtype: str) -> Column:
    """Text to ``dtype``: integers through a decimal, dates from the leading ``yyyy-MM-dd``."""
    if dtype in ("int", "bigint"):
        return raw.try_cast("decimal(38,6)").try_cast(dtype)
    if dtype == "date":
        return F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd")
    if dtype == "timestamp_ntz":
        return raw.try_cast("timestamp_ntz")
    if dtype == "string":
        return raw
    return raw.try_cast(dtype)


# Entities decoded in table cells, in the order they are replaced ('&amp;' last,
# so '&amp;lt;' becomes '&lt;' and not '<').
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", "\u00a0"),
                 ("&amp;", "&")]


def cell_text(raw: Column) -> Column:
    """Inner tags removed and common entities decoded; spaces are kept."""
    text = F.regexp_replace(raw, r"<[^>]*>", "")
    for entity, char in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def html_table_rows(pages: DataFrame, html_col: str, css_class: str, headers: list[tuple[str, str]],
                    keep: list[str] | None = None) -> DataFrame:
    """Rows of the first ``<table>`` whose class attribute is exactly ``css_class``.

    Header cells name the columns: ``headers`` maps header text to an output
    column. Each body row with as many cells as the header becomes a record; the
    flag ``_ragged`` marks rows with another cell count so the caller can report
    them. Cell text is not trimmed. Nested tables are not supported.
    """
    table = F.regexp_extract(
        F.col(html_col),
        r"(?is)<table\b[^>]*\bclass\s*=\s*[\"']\Q" + css_class + r"\E[\"'][^>]*>(.*?)</table>", 1)
    head_cells = F.transform(F.regexp_extract_all(table, F.lit(r"(?is)<th\b[^>]*>(.*?)</th>"), F.lit(1)),
                             lambda c: F.trim(cell_text(c)))
    body = F.regexp_extract(table, r"(?is)<tbody\b[^>]*>(.*)</tbody>", 1)
    body = F.when(body == "", table).otherwise(body)
    rows = F.regexp_extract_all(body, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr>"), F.lit(1))
    staged = pages.select(*[F.col(c) for c in (keep or [])], head_cells.alias("_head"),
                          F.posexplode(rows).alias("_row_pos", "_row"))
    staged = staged.withColumn(
        "_cells", F.regexp_extract_all(F.col("_row"), F.lit(r"(?is)<td\b[^>]*>(.*?)</td>"), F.lit(1)))
    # Header rows inside the body have no <td> cells: they are not records.
    staged = staged.filter(F.size("_cells") > 0)
    out = [cell_text(F.try_element_at(F.col("_cells"), F.nullif(F.array_position(F.col("_head"), F.lit(h)), F.lit(0)).cast("int")))
           .alias(name) for h, name in headers]
    return staged.select(*[F.col(c) for c in (keep or [])], "_row_pos",
                         (F.size("_cells") != F.size("_head")).alias("_ragged"), *out)
