"""Materialising intermediate results and bringing rows with equal keys together."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Stored bytes of input for each partition of :func:`brought_together`; in memory, rows take about ten times as much.
BYTES_TOGETHER = 16 * 1024 * 1024


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    from tillhouse.session import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Unlike a checkpoint it comes with its size, so a join knows from the start whether it is small enough to broadcast.
    """
    from tillhouse.session import run_dir
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's estimate of the size of ``df``, taken without running a job; None if there is none."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def brought_together(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the rows of equal ``keys`` in one partition, for several aggregates by them after one shuffle.

    There are more partitions for a larger input, so what one task holds does not grow with it.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-(estimated_bytes(df) or 0) // BYTES_TOGETHER)), *keys)
