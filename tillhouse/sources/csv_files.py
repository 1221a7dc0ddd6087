"""Delimited files: export with a header, and bulk load by position with rejected rows.

A bulk load binds fields by position, skips the header, keeps empty fields as
NULL, and diverts rows that fail conversion or exceed a column's length to an
error output. More than ``max_errors`` rejected rows fail the load before the
target is touched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.operators.joins import checkpointed

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',  # inner quotes are doubled
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted values may hold line breaks. Such files cannot be split, so large tables should come in many files.
READ_OPTIONS = CSV_OPTIONS | {"multiLine": "true", "nullValue": "", "emptyValue": "\u0001"}


def cell_text(column: str) -> Column:
    """A field as read: NULL where it is missing, empty text where it is an empty pair of quotes."""
    text = F.col(column)
    return F.when(text == READ_OPTIONS["emptyValue"], F.lit("")).otherwise(text)


@dataclass(frozen=True)
class Field:
    """A target column: name, Spark type, and the longest text it accepts (None: no limit)."""

    name: str
    dtype: str = "string"
    max_len: int | None = None


class TooManyRejectedRows(RuntimeError):
    """The load found more rejected rows than allowed; nothing was written."""


@dataclass
class CsvLoad:
    accepted: DataFrame
    rejected: DataFrame
    rejected_count: int


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", single_file: bool = False) -> None:
    """Write ``df`` as comma-separated text with a header; NULL becomes an empty field."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").options(**CSV_OPTIONS).option("encoding", encoding)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Windows code pages are only accepted by the CSV reader and writer with this setting."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def load_csv_by_position(spark: SparkSession, path: str, fields: list[Field], *,
                         encoding: str = "UTF-8", max_errors: int = 10, errors_dir: str | None = None) -> CsvLoad:
    """Read ``path`` binding fields by position; split accepted and rejected rows.

    The parsed rows are checkpointed before they are split, so both outputs see the
    same parse. With ``errors_dir`` the rejected rows and their reasons are also written
    there as CSV, even if the load then fails. Raises :class:`TooManyRejectedRows` above
    ``max_errors`` rejects.
    """
    if encoding.lower().replace("-", "") in ("windows1252", "cp1252"):
        enable_legacy_charsets(spark)
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(fields))]
                              + [T.StructField("_corrupt", T.StringType())])
    raw = (spark.read.schema(raw_schema).options(**READ_OPTIONS).option("encoding", encoding)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
           .csv(path))
    raw = raw.select(*[cell_text(f"_c{i}").alias(f"_c{i}") for i in range(len(fields))], "_corrupt")
    problems = []
    typed = []
    for i, f in enumerate(fields):
        text = F.col(f"_c{i}")
        value = text if f.dtype == "string" else text.try_cast(f.dtype)
        typed.append(value.alias(f.name))
        if f.dtype != "string":
            problems.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{f.name}: conversion")))
        if f.max_len is not None:
            problems.append(F.when(F.length(text) > f.max_len, F.lit(f"{f.name}: too long")))
    problems.append(F.when(F.col("_corrupt").isNotNull(), F.lit("malformed row")))
    parsed = raw.select(*typed, *[F.col(f"_c{i}") for i in range(len(fields))], F.col("_corrupt"),
                        F.concat_ws("; ", F.filter(F.array(*problems), lambda p: p.isNotNull()))
                        .alias("_problem"))
    parsed = checkpointed(parsed)
    rejected = parsed.filter(F.col("_problem") != "").select(
        *[F.col(f"_c{i}").alias(f.name) for i, f in enumerate(fields)], F.col("_problem").alias("reason"))
    accepted = parsed.filter(F.col("_problem") == "").select(*[f.name for f in fields])
    n_rejected = rejected.count()
    if errors_dir is not None and n_rejected:
        write_csv(rejected, errors_dir)
    if n_rejected > max_errors:
        raise TooManyRejectedRows(f"{n_rejected} rows rejected from {path}; at most {max_errors} allowed")
    return CsvLoad(accepted, rejected, n_rejected)


def load_csv_by_header(spark: SparkSession, path: str, mapping: dict[str, Field]) -> DataFrame:
    """Read a CSV whose columns are found by header name; ``mapping`` maps header text to a target field.

    Every field is read as text and converted with ``try_cast``; a header the
    file lacks gives a NULL column, and the file's column order does not matter.
    """
    raw = (spark.read.options(**READ_OPTIONS).option("inferSchema", "false").option("enforceSchema", "false").csv(path))
    present = set(raw.columns)
    cols = []
    for header, f in mapping.items():
        text = cell_text(f"`{header}`") if header in present else F.lit(None).cast("string")
        cols.append((text if f.dtype == "string" else text.try_cast(f.dtype)).alias(f.name))
    return raw.select(*cols)


class MissingColumns(RuntimeError):
    """A file's header row lacks a column that the load needs; nothing was read."""


def _whole_value(text: Column, dtype: str) -> Column:
    """A field converted to ``dtype``. Numbers written NaN are NULL; ``12.0`` is 12."""
    if dtype in ("int", "bigint"):
        text = F.when(text.contains("."), F.regexp_replace(text, r"\.0+$", "")).otherwise(text)
    # Unlike a condition on the text, nullif has the replacement done only once for each value.
    return text if dtype == "string" else F.nullif(text, F.lit("NaN")).cast(dtype)


def load_csvs_by_header(spark: SparkSession, paths: list[str], fields: list[Field]) -> DataFrame:
    """All rows of the CSV files in the folders ``paths``, each field found by the header row of its own file.

    Files may order their columns differently and have others besides. One pass over the text
    finds the header row of each file, the line that names every field, and the rows are then
    read by it. Raises :class:`MissingColumns` if a file has none. A value that does not
    convert fails the job. Files are split among tasks, except those with line breaks in quoted values.
    """
    names = F.array(*[F.lit(f.name) for f in fields])

    file, text = F.col("_metadata.file_path").alias("file"), F.col("value")
    cells = F.transform(F.split(text, ","), lambda x: F.btrim(x, F.lit('"')))
    header = F.when(text.contains(fields[0].name), F.when(F.size(F.array_intersect(cells, names)) == len(fields), text))
    # A line with an odd number of quotes ends inside a quoted value.
    breaks = text.contains('"') & (F.length(F.regexp_replace(text, '[^"]', "")) % 2 == 1)
    found = spark.read.text(paths).select(file, header.alias("value"), breaks.alias("breaks")).groupBy("file", "value").agg(
        F.max("breaks").alias("breaks"))
    headers = checkpointed(found.groupBy("file").agg(F.max("value").alias("value"), F.max("breaks").alias("breaks")).select(
        "file", F.when(text.isNotNull(), cells).alias("header"), "breaks"))
    lacking = headers.filter("header is null").first()
    if lacking:
        raise MissingColumns(f"{lacking['file']} has no header row with all of {', '.join(f.name for f in fields)}")
    width, broken = headers.agg(F.max(F.size("header")), F.max("breaks")).first()
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width or len(fields))])
    places = [(F.array_position("header", f.name).cast("int") - 1).alias(f"_at{i}") for i, f in enumerate(fields)]

    def rows(multi_line: bool) -> DataFrame:
        read = spark.read.schema(schema).options(**READ_OPTIONS).option("header", "false").option("multiLine", multi_line).csv(paths)
        if broken:
            chosen = [r["file"] for r in headers.filter("breaks").select("file").collect()]
            read = read.filter(F.col("_metadata.file_path").isin(chosen) == F.lit(multi_line))
        return read.select(F.array(*schema.names).alias("row"), file)

    read = (rows(False).unionByName(rows(True)) if broken else rows(False)).join(F.broadcast(headers.select("file", *places)), "file")
    texts = read.select(*[F.nullif(F.get("row", F.col(f"_at{i}")), F.lit(READ_OPTIONS["emptyValue"])).alias(f.name)
                          for i, f in enumerate(fields)])
    is_header = reduce(and_, [F.col(f.name).eqNullSafe(f.name) for f in fields])
    return texts.filter(~is_header).select(*[_whole_value(F.col(f.name), f.dtype).alias(f.name) for f in fields])
