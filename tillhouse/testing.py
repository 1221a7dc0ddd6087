"""Comparing a Spark result with a reference result, row multiset against row multiset."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value, float_digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, float_digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), float_digits) if value == value else "nan"
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):  # numpy scalars
        return _norm(value.item(), float_digits)
    return value


def normalized_rows(rows, float_digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in row) for row in rows)


def _is_float(v) -> bool:
    return isinstance(v, float) and not isinstance(v, bool)


def _close(x, y, rel: float) -> bool:
    if _is_float(x) and _is_float(y):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def _tolerant_equal(a: Counter, b: Counter, rel: float) -> bool:
    """Multisets equal when floating values may differ by a relative ``rel``."""
    if sum(a.values()) != sum(b.values()):
        return False

    def groups(c: Counter) -> dict:
        out: dict = {}
        for row, n in c.items():
            key = tuple(None if _is_float(v) else v for v in row)
            out.setdefault(key, []).extend([row] * n)
        return out

    ga, gb = groups(a), groups(b)
    if set(ga) != set(gb):
        return False
    for key, rows_a in ga.items():
        rows_b = gb[key]
        if len(rows_a) != len(rows_b):
            return False
        def float_part(r):
            return tuple((v if _is_float(v) else 0.0) for v in r)

        for ra, rb in zip(sorted(rows_a, key=float_part), sorted(rows_b, key=float_part)):
            if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
                return False
    return True


def compare_rows(spark_rows, ref_rows, float_digits: int = 6, limit: int = 5) -> list[str]:
    """Differences between two row lists as multisets; empty when they agree.

    Decimals and floats are compared as floats with a relative tolerance of 1e-9.
    """
    a, b = normalized_rows(spark_rows, 12), normalized_rows(ref_rows, 12)
    if a == b or _tolerant_equal(a, b, 1e-9):
        return []
    a, b = normalized_rows(spark_rows, float_digits), normalized_rows(ref_rows, float_digits)
    only_a, only_b = a - b, b - a
    out = [f"spark rows {sum(a.values())}, reference rows {sum(b.values())}"]
    out += [f"  only spark: {r} x{n}" for r, n in list(only_a.items())[:limit]]
    out += [f"  only reference: {r} x{n}" for r, n in list(only_b.items())[:limit]]
    return out


def compare_with_sql(df: DataFrame, con, sql: str, float_digits: int = 6) -> list[str]:
    """Run ``sql`` on a DuckDB connection and compare its rows with ``df``'s, column by position."""
    ref = con.sql(sql)
    if len(ref.columns) != len(df.columns):
        return [f"column count differs: spark {df.columns} reference {ref.columns}"]
    if [c.lower() for c in ref.columns] != [c.lower() for c in df.columns]:
        return [f"column names differ: spark {df.columns} reference {ref.columns}"]
    return compare_rows(df.collect(), ref.fetchall(), float_digits)


def register_landed(con, folder: str, names) -> None:
    """Register each landed table of ``folder`` as a DuckDB view of the same name."""
    for name in names:
        con.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
