"""Lines that many documents repeat, dropped from all but one of them.

Lines are keyed by a hash of their trimmed, lowered text. The hashes are range-partitioned
and sorted by document and position, so one pass over each partition meets the document
that keeps a line first and streams past the others. A partition holds a bounded share of
the rows even if one line is everywhere: its rows are spread by document, and the keys cut
by a partition's edge are settled by a small aggregate afterwards. The result is a
compressed bitmap of kept lines for each document; texts are read again only to apply it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType

from tillhouse.llm.storage import keep, read_table
from tillhouse.llm.words import small_batches

SHORTEST = 20
DOCUMENTS = 3

_SPACE = b" \t\n\v\f\r"
# What the pass over a partition says of a line.
DROP, EDGE, SEEN = 0, 1, 2
LINES = "line binary, doc_id long, version long, position int, n_lines int"


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line long enough to be compared."""
    for batch in small_batches(batches, 2):
        rows: list[list] = [[] for _ in range(5)]
        for doc_id, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            lines = (text.as_py() or "").encode().split(b"\n")
            for position, line in enumerate(lines):
                key = line.strip(_SPACE).lower()
                if len(key) >= 4 * SHORTEST or len(key) >= SHORTEST and len(key.decode()) >= SHORTEST:
                    values = hashlib.blake2b(key, digest_size=16).digest(), doc_id, version, position, len(lines)
                    for column, value in zip(rows, values):
                        column.append(value)
        types = (pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)],
                                         names=["line", "doc_id", "version", "position", "n_lines"])


def _first_occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream sorted lines: the first document of each key keeps it, the others drop it.

    Rows wait only while their key has fewer than DOCUMENTS documents. The first key of the
    partition may have begun before it and its rows come out as EDGE; so do waiting rows of
    the last key, of which otherwise a few documents come out as SEEN.
    """
    waiting, first_key, settled = None, None, None  # settled: key and its first documents
    for rows in batches:
        rows = rows if waiting is None else pd.concat([waiting, rows], ignore_index=True)
        if rows.empty:
            continue
        key, doc = rows["line"].to_numpy(), rows["doc_id"].to_numpy()
        first_key = key[0] if first_key is None else first_key
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new_doc = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])
        run = np.cumsum(new_key) - 1
        starts = np.flatnonzero(new_key)
        documents = np.add.reduceat(new_doc, starts)
        keeper = doc[starts].copy()
        if settled is not None and settled[0] == key[0]:
            documents[0], keeper[0] = DOCUMENTS, settled[1][0]
        last = run == run[-1]
        if documents[-1] >= DOCUMENTS:
            if settled is None or settled[0] != key[-1]:
                settled = key[-1], doc[last & new_doc][:DOCUMENTS]
            waiting, ready = None, np.ones(len(rows), dtype=bool)
        else:
            waiting, ready = rows[last], ~last
        edge = key == first_key
        dropped = ready & ~edge & (documents[run] >= DOCUMENTS) & (doc != keeper[run])
        yield rows[dropped].assign(kind=DROP)
        yield rows[ready & edge].assign(kind=EDGE)
    if waiting is not None:
        yield waiting.assign(kind=EDGE)
    elif settled is not None and settled[0] != first_key:
        yield pd.DataFrame({"line": settled[0], "doc_id": settled[1], "version": 0, "position": 0, "n_lines": 0,
                            "kind": SEEN})


@F.pandas_udf(BinaryType())
def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    out = []
    for n, positions in zip(n_lines, dropped):
        kept = np.ones(n, dtype=bool)
        kept[positions] = False
        out.append(zlib.compress(np.packbits(kept).tobytes()))
    return pd.Series(out, dtype=object)


def kept_line_bitmaps(docs: DataFrame) -> DataFrame:
    """For each document of ``docs`` (doc_id, text) that loses lines, which lines stay.

    Returns ``doc_id``, ``version`` (a hash of the text), ``n_lines`` and ``kept``: a zlib-
    compressed bitmap, one bit for each line, most significant first. A line found in three
    or more documents stays in the one with the largest doc_id; see :func:`drop_repeated_lines`.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.xxhash64("text").alias("version"), "text")
    lines = keep(texts.mapInArrow(_line_batches, LINES), "lines")
    order = ["line", F.desc("doc_id")]
    found = keep(lines.repartitionByRange(*order).sortWithinPartitions(*order, "version", "position").mapInPandas(
        _first_occurrences, f"{LINES}, kind int"), "occurrences")
    edges = found.filter(F.col("kind") != DROP)
    # At most two keys for each partition.
    keys = edges.select("line", "doc_id").distinct().groupBy("line").agg(
        F.max("doc_id").alias("keeper"), F.count("*").alias("documents")).filter(F.col("documents") >= DOCUMENTS)
    late = edges.filter(F.col("kind") == EDGE).join(F.broadcast(keys), "line").filter("doc_id < keeper")
    dropped = found.filter(F.col("kind") == DROP).select("doc_id", "version", "position", "n_lines").unionByName(
        late.select("doc_id", "version", "position", "n_lines"))
    return dropped.groupBy("doc_id", "version", "n_lines").agg(F.collect_list("position").alias("positions")).select(
        "doc_id", "version", "n_lines", _bitmap("n_lines", "positions").alias("kept"))


def _apply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        counts, dropped, texts = [], [], []
        for text, bitmap in zip(batch.column(1), batch.column(2)):
            lines = (text.as_py() or "").split("\n")
            counts.append(len(lines))
            if bitmap.is_valid:
                kept = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), dtype=np.uint8), count=len(lines))
                lines = [line for line, stays in zip(lines, kept.tolist()) if stays]
            dropped.append(counts[-1] - len(lines))
            texts.append("\n".join(lines))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
            names=["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the lines that other documents repeat.

    Two lines are the same if they agree after trimming white space and lowering A to Z.
    Lines of 20 or more characters found in three or more documents are dropped from all but
    the document with the largest doc_id, which keeps each of its own. Returns ``doc_id``,
    ``text``, ``n_lines`` (before) and ``n_dropped``.

    Null and empty texts are one empty line. Repeated rows stay, and count as one document.
    Rows without a doc_id keep all lines and count nowhere. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The bitmaps grow with the corpus, so they are joined by a shuffle, never broadcast.
    bitmaps = kept_line_bitmaps(docs).select("doc_id", "version", "kept").hint("merge")
    return docs.withColumn("version", F.xxhash64("text")).join(bitmaps, ["doc_id", "version"], "left").select(
        "doc_id", "text", "kept").mapInArrow(_apply_batches, "doc_id long, text string, n_lines long, n_dropped long")


def repeated_lines_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines kept and dropped in every document, with a digest of the text that stays."""
    return drop_repeated_lines(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
