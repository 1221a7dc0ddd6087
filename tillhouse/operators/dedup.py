"""Latest-row and first-row selection per key, without collecting any group in one place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import By, struct_sort_fields


def first_per_group(df: DataFrame, keys: list[str], order: list[By]) -> DataFrame:
    """Exactly one row per key: the first in ``order``, remaining ties by all columns ascending, NULL first.

    Runs as an aggregate of ``min(struct(...))``, which Spark combines map-side, so
    a key that holds a large share of the rows is reduced before the shuffle.
    """
    cols = df.columns
    sort_fields = struct_sort_fields(order, df.schema)
    payload = [F.col(c).alias(f"_v_{c}") for c in cols]
    picked = df.groupBy(*[F.col(k) for k in keys]).agg(
        F.min(F.struct(*sort_fields, *payload)).alias("_first"))
    return picked.select(*[F.col(f"_first._v_{c}").alias(c) for c in cols])


def keep_max_with_ties(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the greatest value of their key; every tie survives.

    NULL ranks below every value, so a key whose rows all lack the value keeps them all.
    The per-key maximum is a small aggregate joined back on the key (NULL-safe).
    """
    mx = df.groupBy(*keys).agg(F.max(order_col).alias("_max_order")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_max_order")
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    joined = df.join(mx, cond, "inner")
    return joined.filter(F.col(order_col).eqNullSafe(F.col("_max_order"))).select(*df.columns)
