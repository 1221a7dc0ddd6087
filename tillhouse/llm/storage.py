"""Reading landed tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_dir


# Folders that :func:`keep` made since the innermost :func:`keep_last` began.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a landed folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it back.

    This cuts the lineage: later steps, and tasks repeated after the loss of an
    executor, start from files that every executor can read.
    """
    folder = run_dir(df.sparkSession, name)
    if (made := _MADE.get()) is not None:
        made.append(folder)
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


def keep_last(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """:func:`keep` the table that ``build`` returns, and remove those that it kept on the way.

    A job of many steps then takes no more room afterwards than its result.
    """
    made: list[str] = []
    outer = _MADE.set(made)
    try:
        df = build()
        _MADE.reset(outer)
        outer = None
        return keep(df, name)
    finally:
        if outer is not None:
            _MADE.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
