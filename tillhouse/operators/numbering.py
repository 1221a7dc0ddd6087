"""Global row numbering (surrogate keys) without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted on the full order, materialised with a
reliable checkpoint (range boundaries are sampled, so they must be fixed once),
counted per partition, and numbered as ``offset(partition) + position``. Only the
per-partition counts, one row per partition, reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import checkpointed, estimated_bytes
from tillhouse.operators.ordering import By, asc, sort_columns
from tillhouse.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the record position in the low 33 bits


# Target bytes per range partition when the partition count is derived from the plan's size estimate.
BYTES_PER_PARTITION = 128 * 1024 * 1024


def partitions_for(df: DataFrame) -> int:
    """Range partitions for ``df``: its estimated size over 128 MB, at most the shuffle partition count.

    The estimate is the optimizer's, taken without running a job; a small
    dimension gets one partition, which needs no sampling of range boundaries.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(df)
    return limit if size is None else max(1, min(limit, -(-size // BYTES_PER_PARTITION)))


def number_rows(df: DataFrame, order: list[By], name: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering rows ``start..start+N-1`` in ``order``; the result is materialised.

    Rows that tie on every ordered column get consecutive numbers in an arbitrary
    order, so the order should cover all columns when the numbering must be repeatable.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or partitions_for(df)
    cols = sort_columns(order)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = ranged.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    position = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One count per partition: at most ``n`` small rows, turned into a literal
    # array of offsets, so numbering is a projection with no join or window.
    counts = dict(tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), (part + 1).cast("int"))
    return tagged.select(
        (offset.cast("long") + position + F.lit(start)).cast("long").alias(name),
        *[F.col(c) for c in df.columns])


def lasting_keys(rows: DataFrame, held: DataFrame, key: str, identity: list[str], largest: int) -> DataFrame:
    """The key in ``held`` for each row of ``rows`` that is there already, and a new one for each other row.

    Returns ``key`` (as in ``rows``), ``lasting`` and ``version``. Rows are the same when all columns of ``identity``
    are equal, NULL equal to NULL; of several such rows, the first by ``key`` gets the
    smallest key held. New keys follow on ``largest``, in the order of ``key``. ``version`` is the
    smallest lasting key of rows that are the same.
    """
    def nth(df: DataFrame, names: list[str]) -> DataFrame:
        return df.withColumn("_nth", F.row_number().over(Window.partitionBy(*names).orderBy(key)))

    old = nth(held.select(key, *identity), identity).select(
        F.col(key).alias("lasting"), F.col("_nth").alias("_held_nth"), *[F.col(c).alias(f"_held_{c}") for c in identity])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in identity], F.col("_nth") == F.col("_held_nth"))
    matched = checkpointed(nth(rows.select(key, *identity), identity).join(old, same, "left").select(key, "lasting", *identity))
    unseen = matched.filter("lasting is null").drop("lasting")
    new = number_rows(unseen, asc(key), "lasting", start=largest + 1)
    return matched.filter("lasting is not null").unionByName(new).select(
        key, "lasting", F.min("lasting").over(Window.partitionBy(*identity)).alias("version"))
