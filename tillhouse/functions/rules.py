"""Ordered value mappings: the first matching rule wins, NULL falls to the default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(col: Column | str, rules: Sequence[tuple[str, Sequence[str], str]],
                default: Column | str | None) -> Column:
    """Map a text column with ordered rules.

    Each rule is ``(test, fragments, result)`` where ``test`` is ``"startswith"``
    or ``"contains"``; fragments are compared with the lower-cased value. The first
    rule with any matching fragment gives its result. ``default`` is either a
    literal result or a Column (for "otherwise unchanged").
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    expr = None
    for test, fragments, result in rules:
        cond = None
        for frag in fragments:
            one = c.startswith(frag) if test == "startswith" else c.contains(frag)
            cond = one if cond is None else (cond | one)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback)


def whole_value_match(col: Column | str, rules: Sequence[tuple[Sequence[str], str]],
                      default: Column | str | None) -> Column:
    """Map a value by whole-value equality after trimming spaces and lower-casing."""
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    expr = None
    for values, result in rules:
        cond = c.isin(list(values))
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback)
