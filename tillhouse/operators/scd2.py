"""Type 2 slowly changing dimensions as set operations over a change feed.

Change lines carry their position in the feed: landing time, file and line
number. A line's effective date is the date it landed. Applying the feed in
order is equivalent to:

1. every change line becomes a version starting on its effective date;
2. a version ends on the effective date of the key's next change line; the last
   version of a key stays open and active;
3. open base versions of a changed key end on the key's first effective date;
4. every other base row is kept as it is.

Step 2 only needs the next line of the same key. Within one file that line has
the same effective date, so only the last line of each (key, file) pair needs
the next *file* of the key: lines are first reduced to (key, file) pairs, which
keeps a customer with very many lines from landing in a single window task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scd2_apply(base: DataFrame, changes: DataFrame, *, key: str, version_cols: list[str],
               file_col: str, landed_col: str, line_col: str,
               start_col: str = "start_date", end_col: str = "end_date",
               active_col: str = "is_active") -> DataFrame:
    """History after applying ``changes`` to ``base``; columns are ``base.columns``.

    ``changes`` holds ``key``, the feed position columns and ``version_cols``
    already typed like the base; history columns not in it are derived here.
    """
    lines = changes.withColumn("_eff", F.to_date(F.col(landed_col)))
    pairs = lines.groupBy(key, file_col).agg(
        F.min(landed_col).alias("_landed"), F.max(line_col).alias("_last_line"),
        F.min("_eff").alias("_file_eff"))
    per_key = Window.partitionBy(key).orderBy("_landed", file_col)
    pairs = pairs.withColumn("_next_eff", F.lead("_file_eff").over(per_key))
    versions = lines.join(pairs, [key, file_col], "inner")
    is_last_in_file = F.col(line_col) == F.col("_last_line")
    end = F.when(is_last_in_file, F.col("_next_eff")).otherwise(F.col("_eff"))
    active = F.when(is_last_in_file & F.col("_next_eff").isNull(), 1).otherwise(0)
    derived = {start_col: F.col("_eff"), end_col: end, active_col: active}
    new_rows = versions.select(*[
        (derived[c] if c in derived else F.col(c)).cast(base.schema[c].dataType).alias(c)
        for c in base.columns])

    first_eff = pairs.groupBy(key).agg(F.min("_file_eff").alias("_first_eff"))
    return _closed(base, first_eff, key, end_col, active_col).unionByName(new_rows)


def _closed(base: DataFrame, first_eff: DataFrame, key: str, end_col: str, active_col: str) -> DataFrame:
    """``base`` with the open versions of changed keys ended on the key's first effective date."""
    closing = (F.col(active_col) == 1) & F.col("_first_eff").isNotNull()
    return base.join(first_eff, key, "left").select(*[
        F.when(closing, F.col("_first_eff")).otherwise(F.col(c)).alias(c) if c == end_col else
        F.when(closing, F.lit(0)).otherwise(F.col(c)).alias(c) if c == active_col else
        F.col(c) for c in base.columns])


def versions_of_file(changes: DataFrame, *, key: str, file_col: str, landed_col: str, line_col: str,
                     start_col: str = "start_date", end_col: str = "end_date", active_col: str = "is_active") -> DataFrame:
    """Change lines as the versions that their own file makes of them, whatever files come before or after.

    The last line of each (key, file) pair is open; the others end on the day they start. ``_ends`` is
    set on the last line only: the date on which the file ends the versions that the key had before.
    """
    lines = changes.withColumn(start_col, F.to_date(F.col(landed_col)))
    pairs = lines.groupBy(key, file_col).agg(F.max(line_col).alias("_last_line"), F.min(start_col).alias("_file_eff"))
    is_last = F.col(line_col) == F.col("_last_line")
    return lines.join(pairs, [key, file_col]).withColumns({
        end_col: F.when(~is_last, F.col(start_col)), active_col: F.when(is_last, 1).otherwise(0),
        "_ends": F.when(is_last, F.col("_file_eff"))}).drop("_last_line", "_file_eff")


def scd2_continue(base: DataFrame, versions: DataFrame, endings: DataFrame, *, key: str, file_col: str, landed_col: str,
                  end_col: str = "end_date", active_col: str = "is_active") -> DataFrame:
    """History after files whose ``versions`` are known (:func:`versions_of_file`); columns are ``base.columns``.

    ``endings`` has one row for each key of each file, with the date on which the file ends the
    key's earlier versions in ``end_col``.
    """
    per_key = Window.partitionBy(key).orderBy(landed_col, file_col)
    following = endings.select(key, file_col, F.lead(end_col).over(per_key).alias("_next_eff"))
    is_ended = (F.col(active_col) == 1) & F.col("_next_eff").isNotNull()
    derived = {end_col: F.when(is_ended, F.col("_next_eff")).otherwise(F.col(end_col)),
               active_col: F.when(is_ended, 0).otherwise(F.col(active_col))}
    new_rows = versions.join(following, [key, file_col]).select(*[derived.get(c, F.col(c)).alias(c) for c in base.columns])
    first_eff = endings.groupBy(key).agg(F.min(end_col).alias("_first_eff"))
    return _closed(base, first_eff, key, end_col, active_col).unionByName(new_rows)


def applied_changes(base: DataFrame, changes: DataFrame, *, key: str, compare_cols: list[str],
                    file_col: str, landed_col: str, line_col: str,
                    active_col: str = "is_active") -> DataFrame:
    """Change lines that alter history, with a boolean ``_skipped`` for the others.

    A line is skipped when the history, as it stands after all earlier lines,
    holds an active version of its key equal in every compared column (NULL equal
    to NULL). Until a key's first applied line, its active versions are those of
    the base; after it, the only active version is the last applied line. So a
    line is skipped when it is in a leading run of lines equal to some active base
    version, or, after that run, when it equals the key's previous line.

    The previous line and the count of earlier lines outside the base are found
    within each (key, file) pair, plus a per-pair summary carried over the key's
    files, so no window ever holds all lines of one key.
    """
    active_base = base.filter(F.col(active_col) == 1).select(key, *compare_cols).distinct() \
        .withColumn("_in_base", F.lit(True))
    cond = reduce(lambda a, b: a & b,
                  [changes[c].eqNullSafe(active_base[c]) for c in [key] + compare_cols])
    flagged = changes.join(active_base, cond, "left").select(
        *[changes[c] for c in changes.columns], F.coalesce(active_base["_in_base"], F.lit(False)).alias("_in_base"))
    outside = F.when(~F.col("_in_base"), 1).otherwise(0)
    values = F.struct(*[F.col(c) for c in compare_cols])

    in_file = Window.partitionBy(key, file_col).orderBy(line_col)
    lines = flagged.select(
        "*", F.lag(values).over(in_file).alias("_prev_in_file"),
        F.coalesce(F.sum(outside).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_outside_before_in_file"))

    pairs = flagged.groupBy(key, file_col).agg(
        F.min(landed_col).alias("_landed"), F.max_by(values, F.col(line_col)).alias("_last_values"),
        F.sum(outside).alias("_outside"))
    over_files = Window.partitionBy(key).orderBy("_landed", file_col)
    pairs = pairs.select(
        key, file_col, F.lag("_last_values").over(over_files).alias("_prev_file_last"),
        F.coalesce(F.sum("_outside").over(over_files.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_outside_before_file"))

    joined = lines.join(pairs, [key, file_col], "inner")
    previous = F.coalesce(F.col("_prev_in_file"), F.col("_prev_file_last"))
    same_as_previous = previous.isNotNull() & reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(previous.getField(c)) for c in compare_cols])
    outside_before = F.col("_outside_before_file") + F.col("_outside_before_in_file")
    in_leading_run = (outside_before == 0) & F.col("_in_base")
    skipped = in_leading_run | ((outside_before > 0) & same_as_previous)
    return joined.select(*[F.col(c) for c in changes.columns], F.coalesce(skipped, F.lit(False)).alias("_skipped"))


def valid_on(history: DataFrame, day, start_col: str = "start_date", end_col: str = "end_date"):
    """Condition: the version is valid on ``day`` (start <= day < end, open end allowed)."""
    d = F.lit(day).cast("date") if not hasattr(day, "alias") else day
    return (F.col(start_col) <= d) & (F.col(end_col).isNull() | (d < F.col(end_col)))
