"""Generic data-quality operators. Each returns offending values or counts as a DataFrame.

Counting checks over many columns of one table run as a single aggregate (one
scan), then are turned into rows with ``unpivot``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def count_flags(df: DataFrame, table: str, flags: dict[str, dict[str, Column]], id_name: str = "column_name"
                ) -> DataFrame:
    """Count rows per flag in one scan.

    ``flags`` maps an id (a column or check name) to named boolean expressions;
    the result has ``table_name``, ``id_name`` and one count column per name.
    """
    measures = sorted({m for exprs in flags.values() for m in exprs})
    aggs = []
    for i, (ident, exprs) in enumerate(flags.items()):
        for m in measures:
            cond = exprs.get(m)
            value = F.count(F.when(cond, 1)) if cond is not None else F.lit(0).cast("bigint")
            aggs.append(value.alias(f"{m}__{i}"))
    row = df.agg(*aggs)
    parts = []
    for i, ident in enumerate(flags):
        parts.append(F.struct(F.lit(ident).alias(id_name), *[F.col(f"{m}__{i}").alias(m) for m in measures]))
    return row.select(F.explode(F.array(*parts)).alias("_r")).select(
        F.lit(table).alias("table_name"), F.col(f"_r.{id_name}").alias(id_name),
        *[F.col(f"_r.{m}").cast("bigint").alias(m) for m in measures])


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """NULLs per column (empty text is not NULL) with the table's row count."""
    flags = {c: {"null_rows": F.col(c).isNull(), "total_rows": F.lit(True)} for c in df.columns}
    return count_flags(df, table, flags).select("table_name", "column_name", "null_rows", "total_rows")


def padded_counts(df: DataFrame, table: str) -> DataFrame:
    """Per text column, values starting and ending with a space (U+0020), separately."""
    flags = {c: {"leading": F.col(c).startswith(" "), "trailing": F.col(c).endswith(" ")}
             for c in string_columns(df)}
    return count_flags(df, table, flags).select("table_name", "column_name", "leading", "trailing")


def value_frequencies(df: DataFrame, table: str, columns: list[str], where: Column | None = None) -> DataFrame:
    """Distinct values of ``columns`` as text, NULL included, with their row counts (one scan)."""
    rows = df.filter(where) if where is not None else df
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_p"))
    return pairs.groupBy(F.col("_p.column_name").alias("column_name"), F.col("_p.value").alias("value")) \
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "column_name", "value", "rows")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring on more than one row, with the count (NULL keys grouped together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def rows_with_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Whole rows whose key occurs on more than one row; NULL keys never match."""
    repeated = duplicate_keys(df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])), keys)
    return df.join(repeated.select(*keys), keys, "left_semi")


def preview_rows(df: DataFrame, n: int = 100, order: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order`` (a top-n sort, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in floating columns replaced by NULL, other columns unchanged."""
    floating = (T.FloatType, T.DoubleType)
    return df.select(*[F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, floating) else F.col(f.name) for f in df.schema.fields])


def key_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """Repeated non-NULL keys with their counts, plus one NULL row with the count of NULL keys."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counted.filter(F.col(key).isNull() | (F.col("occurrences") > 1))
    return bad.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                      "occurrences")


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)
