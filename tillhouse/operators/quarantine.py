"""Quarantine tables: append-only findings with running ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import midnight
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ordering import asc

FINDING_COLUMNS = ["field_name", "field_value", "error_reason"]


def findings_from_rules(df: DataFrame, key: str, rules: list[tuple[Column, str, Column, Column]]) -> DataFrame:
    """One finding per row and failed rule, from a single scan.

    Each rule is ``(failed, field_name, field_value, error_reason)``; the rules of a
    row become an array of structs, failed ones are kept and exploded.
    """
    structs = [F.when(failed, F.struct(F.lit(field).alias("field_name"), value.cast("string").alias("field_value"),
                                       reason.alias("error_reason")))
               for failed, field, value, reason in rules]
    return df.select(F.col(key).alias("business_key"),
                     F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("_f")) \
        .select("business_key", *[F.col(f"_f.{c}").alias(c) for c in FINDING_COLUMNS])


def number_findings(findings: DataFrame, id_col: str = "quarantine_id", start: int = 1) -> DataFrame:
    """Give findings running ids ``start..``; the order covers all columns, so ids are repeatable."""
    return number_rows(findings, asc(*findings.columns), id_col, start=start)


def stamp(as_of: dt.date) -> Column:
    return midnight(as_of)


def new_findings(existing: DataFrame | None, found: DataFrame, key: str = "business_key",
                 repeats: bool = False) -> DataFrame:
    """Findings absent from ``existing``; distinct within the run unless ``repeats`` are kept.

    Two findings are the same when key, field, value and reason are equal, NULL equal to NULL.
    """
    cols = [key] + FINDING_COLUMNS
    fresh = found.select(*cols) if repeats else found.select(*cols).dropDuplicates(cols)
    if existing is None:
        return fresh
    old = existing.select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    cond = None
    for c in cols:
        one = fresh[c].eqNullSafe(old[f"_old_{c}"])
        cond = one if cond is None else cond & one
    return fresh.join(old, cond, "left_anti")


def append_findings(existing: DataFrame | None, found: DataFrame, as_of: dt.date,
                    key: str = "business_key", repeats: bool = False) -> DataFrame:
    """Rows to append: new findings with ids continuing after the table's largest id and the load date."""
    start = 1
    if existing is not None:
        top = existing.agg(F.max("quarantine_id")).first()[0]
        start = (top or 0) + 1
    fresh = new_findings(existing, found, key, repeats)
    numbered = number_findings(fresh, start=start)
    return numbered.withColumn("load_date", stamp(as_of))
