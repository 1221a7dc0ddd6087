"""Incremental appends of landed files, in landing order, as set operations.

The classic loader walks files one by one, reading the target's largest key
before each file. Because every line that is skipped has a key at or below the
mark, the mark in front of file *i* equals the largest key of *all* lines in the
files before *i*. So the walk becomes: one aggregate per file, a running maximum
over the (small) per-file table, and a filter of the lines against their file's
mark, all in one job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import checkpointed, written


# A file is known by its name and the time it landed: a name that lands again is another file.
FILE = ["_file", "_landed"]


@dataclass
class AppendPlan:
    """Lines flagged with ``_appended`` and a per-file summary of the load."""

    lines: DataFrame
    files: DataFrame

    @property
    def appended(self) -> DataFrame:
        return self.lines.filter(F.col("_appended")).drop("_appended", "_mark")

    def file_report(self) -> DataFrame:
        """rows_in_file and rows_appended per file, with the mark the file was checked against."""
        per_file = self.lines.groupBy(*FILE).agg(
            F.count(F.lit(1)).alias("rows_in_file"),
            F.count(F.when(F.col("_appended"), 1)).alias("rows_appended"))
        return self.files.join(per_file, FILE, "left").select(
            *FILE, "_mark", F.coalesce("rows_in_file", F.lit(0)).alias("rows_in_file"),
            F.coalesce("rows_appended", F.lit(0)).alias("rows_appended"))


def _marks(files: DataFrame, prior_mark: str | None) -> DataFrame:
    """The largest key of all files before each one, found per month and carried over the months.

    Only one row for each month with files reaches the driver.
    """
    files = checkpointed(files.withColumn("_month", F.date_format("_landed", "yyyy-MM")))
    month_marks, mark = [], prior_mark
    for month, largest in files.groupBy("_month").agg(F.max("_file_max")).orderBy("_month").collect():
        month_marks.append((month, mark))
        mark = max((k for k in (mark, largest) if k is not None), default=None)
    before_month = files.sparkSession.createDataFrame(month_marks, "_month string, _month_mark string")
    earlier = Window.partitionBy("_month").orderBy("_landed", "_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("_in_month", F.max("_file_max").over(earlier)).join(F.broadcast(before_month), "_month").select(
        *FILE, F.greatest("_month_mark", "_in_month").alias("_mark"))


def high_water_mark_plan(lines: DataFrame, *, file_col: str, landed_col: str, key_col: str,
                         prior_mark: str | None = None, largest: DataFrame | None = None) -> AppendPlan:
    """Flag the lines a per-file high-water-mark append keeps.

    Files are taken in order of ``landed_col`` then ``file_col``. The mark of a file is the
    largest key loaded before it (``prior_mark`` by earlier loads), in text order by code
    point. While there is none, files are kept whole, NULL keys included; then a line is
    kept only when its key is not NULL and sorts above the mark.

    ``largest`` (``file_col``, ``landed_col``, ``key_col``) has the largest key of each file, where
    the caller finds it faster than by comparing the text of all keys.
    """
    keyed = lines.withColumns({"_file": F.col(file_col), "_landed": F.col(landed_col)})
    if largest is None:
        largest = lines.groupBy(file_col, landed_col).agg(F.max(key_col).alias(key_col))
    per_file = largest.select(F.col(file_col).alias("_file"), F.col(landed_col).alias("_landed"), F.col(key_col).alias("_file_max"))
    # There are few files, and as a table with a known size their marks reach the lines without a shuffle of the lines.
    files = written(_marks(per_file, prior_mark), "file-marks")
    keep = F.col("_mark").isNull() | F.coalesce(F.col(key_col) > F.col("_mark"), F.lit(False))
    return AppendPlan(keyed.join(files, FILE).withColumn("_appended", keep), files)


def first_seen_plan(lines: DataFrame, *, file_col: str, landed_col: str, key_col: str,
                    tie_cols: list[str], loaded_keys: DataFrame | None = None) -> DataFrame:
    """One line per key not loaded yet: the first by landing order, then ``tie_cols``.

    Lines with a NULL key are dropped. ``loaded_keys`` (one column, ``key_col``)
    holds keys already in the target; their lines are ignored, so late lines load
    while re-sent and amended ones do not. Runs as a map-side combined aggregate.
    """
    candidates = lines.filter(F.col(key_col).isNotNull())
    if loaded_keys is not None:
        candidates = candidates.join(loaded_keys, key_col, "left_anti")
    payload = [c for c in candidates.columns if c != key_col]
    order = [landed_col, file_col] + tie_cols
    rest = [c for c in payload if c not in order]
    picked = candidates.groupBy(key_col).agg(
        F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first"))
    return picked.select(key_col, *[F.col(f"_first.{c}").alias(c) for c in payload])
