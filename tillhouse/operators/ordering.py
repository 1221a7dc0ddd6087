"""Row orderings expressed as data, so one ordering drives windows, sorts and struct-min picks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.dates import ntz_micros


@dataclass(frozen=True)
class By:
    """One sort item: a column name, direction and where NULLs go."""

    name: str
    descending: bool = False
    nulls_first: bool | None = None  # default: first when ascending, last when descending

    @property
    def nulls_go_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first

    def sort_column(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()


def asc(*names: str) -> list[By]:
    return [By(n) for n in names]


def sort_columns(order: list[By]) -> list[Column]:
    return [b.sort_column() for b in order]


def _ascending_proxy(b: By, dtype: T.DataType) -> Column:
    """A column whose ascending order equals ``b``'s order on the value itself."""
    c = F.col(b.name)
    if not b.descending:
        return c
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampNTZType):
        return -ntz_micros(c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                          T.DoubleType, T.DecimalType)):
        return -c
    raise TypeError(f"descending order on {dtype.simpleString()} needs a window, not a struct pick")


def struct_sort_fields(order: list[By], schema: T.StructType) -> list[Column]:
    """Fields for ``min(struct(...))`` so that the minimum is the first row in ``order``.

    Spark compares structs field by field with NULL before any value, so each sort
    item becomes an optional NULL flag (when NULLs must go last) and a value whose
    ascending order is the wanted one.
    """
    fields: list[Column] = []
    for i, b in enumerate(order):
        dtype = schema[b.name].dataType
        if not b.nulls_go_first:
            fields.append(F.col(b.name).isNull().alias(f"_n{i}"))
        fields.append(_ascending_proxy(b, dtype).alias(f"_o{i}"))
    return fields
