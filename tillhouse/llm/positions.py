"""Counting rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ordering import asc

# Rows of one group that a task handles together.
BLOCK = 4096


def with_blocks(groups: DataFrame, first: str, last: str) -> DataFrame:
    """Repeat each row for every ``block`` between two positions, so that large groups can be joined in parts."""
    return groups.withColumn("block", F.explode(F.sequence(F.floor(F.col(first) / BLOCK), F.floor(F.col(last) / BLOCK))))


def with_positions(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``position``, counting from 1 within ``group`` in the order of the columns ``order``, nulls first.

    Rows are numbered in one order over all groups, and the number of the group's first row
    is taken off. A group is never gathered in one task. Rows equal in all of ``order`` follow one another in any order.
    """
    numbered = number_rows(rows, asc(group, *order), "number", start=0)
    groups = numbered.groupBy(group).agg(F.min("number").alias("first"), F.max("number").alias("last"))
    return numbered.withColumn("block", F.floor(F.col("number") / BLOCK)) \
        .join(with_blocks(groups, "first", "last"), [group, "block"]) \
        .withColumn("position", F.col("number") - F.col("first") + 1).select(*rows.columns, "position")
