"""From raw documents to packed token rows, stage by stage.

Each stage reads what the one before it wrote, so a run that breaks off loses one stage
at most. All stages but the last return the columns of ``documents``, whatever others it has
besides ``doc_id``, ``text`` and ``source``.

Null texts count as empty. Every row counts for itself, also where several have the same
``doc_id`` or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillhouse.llm.decontamination import contaminated
from tillhouse.llm.mixing import mix_sizes, text_size
from tillhouse.llm.near_duplicates import near_duplicates
from tillhouse.llm.packing import pack_tokens
from tillhouse.llm.quality import ACCEPT, fit_quality, score_quality
from tillhouse.llm.storage import keep, keep_last, read_table
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ordering import By


def _rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with an id of its own in ``row``, written so that the ids stay."""
    return keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "rows")


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the acceptance threshold."""
    scorer = fit_quality(docs, read_table(spark, source_dir, "labels"))
    # The other columns travel as one, so that none of them can clash with the score.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    scored = score_quality(docs.select(others, "text"), scorer, "others")
    return scored.filter(F.col("score") >= ACCEPT).select("others.*", "text").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest doc_id, if any has one."""
    rows = _rows(docs)

    def grouped() -> DataFrame:
        groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(
            F.col("doc_id").alias("row"), "component_id")
        return groups.join(rows.select("row", F.col("doc.doc_id").alias("doc_id")), "row")

    # Sketches and shingles take more room than the texts, and nothing after this needs them.
    members = keep_last(spark, grouped, "members")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    dropped = members.select("row").join(first.select("first.row"), "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop rows that hold half or more of a benchmark item."""
    rows = _rows(docs)
    found = contaminated(rows.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, source_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out rows so that sources reach their target shares.

    Rows are numbered by doc_id, source and text first, so the mix does not depend on how they are partitioned.
    """
    rows = _rows(docs)
    sized = rows.select("row", F.col("doc.doc_id").alias("doc_id"), F.col("doc.source").alias("source"),
                        text_size("doc.text").alias("size"), F.xxhash64("doc.source", "doc.text").alias("content"))
    numbered = number_rows(sized, [By("doc_id", nulls_first=False), By("content"), By("row")], "number")
    copies = mix_sizes(numbered.select(F.col("number").alias("doc_id"), "source", "size")).filter("copies > 0")
    taken = keep(numbered.select("row", "number").join(copies.select(F.col("doc_id").alias("number"), "copies"), "number"), "taken")
    return rows.join(taken.select("row", "copies"), "row") \
        .select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the mix, packed into rows of fixed length."""
    return pack_tokens(docs)


STAGES = [
    ("keep good documents", keep_good),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_benchmark_passages),
    ("mix sources", mix_to_targets),
    ("pack tokens", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written and read again, and return the packed rows."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
