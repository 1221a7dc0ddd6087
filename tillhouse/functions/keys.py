"""Business row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def padded_row_key(order_number: Column | str, line_item: Column | str,
                   order_width: int = 7, line_width: int = 3) -> Column:
    """Order number zero-filled to 7, ``_``, line item zero-filled to 3.

    Longer numbers are kept whole (``lpad`` would cut them). NULL when either part is NULL.
    """
    o = F.col(order_number) if isinstance(order_number, str) else order_number
    li = F.col(line_item) if isinstance(line_item, str) else line_item
    return F.when(o.isNotNull() & li.isNotNull(), F.concat(_filled(o.cast("long"), order_width), F.lit("_"),
                                                           _filled(li.cast("long"), line_width)))


def _filled(number: Column, width: int) -> Column:
    """``number`` zero-filled; only negative ones need the slower formatter, which fills behind the sign."""
    return F.when(number.between(0, 10 ** width - 1), F.lpad(number.cast("string"), width, "0")) \
        .when(number >= 0, number.cast("string")).otherwise(F.format_string(f"%0{width}d", number))
