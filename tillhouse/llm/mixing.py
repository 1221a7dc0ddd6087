"""Mixing sources to target weights by entropy balancing.

Each source gets a target in words. Among all ways of repeating or thinning its
documents that meet the target, the one that departs least from taking every document
once (in relative entropy, no document more than MOST times) gives a document of s words
the rate min(MOST, exp(l * s)), with one multiplier l for each source. The multipliers
minimise the convex dual; Newton steps find them, each one aggregate over the table of
document sizes. Rates are then rounded to whole copies, the error carried from long
documents to short ones, so that every source comes close to its target.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillhouse.llm.storage import keep, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2
# Documents whose copies are rounded together.
BLOCK = 2000
TOLERANCE = 1e-6


def source_targets(sizes: dict[str | None, int], weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, by weight, each source at most ``most`` times.

    Weights repeat over the sources in code point order, a missing source last. What a
    source cannot give goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and left * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
        left -= sum(targets[s] for s in full)
        open_ -= set(full)
    return targets


def _lookup(values: dict) -> Column:
    """The value of a row's source, as an expression. There are few sources."""
    found = F.lit(None).cast("double")
    named = {s: v for s, v in values.items() if s is not None}
    if named:
        found = F.create_map(*(F.lit(x) for item in named.items() for x in item))[F.col("source")]
    return F.when(F.col("source").isNull(), F.lit(values.get(None))).otherwise(found).cast("double")


def _multipliers(counted: DataFrame, sizes: dict, targets: dict, most: float) -> dict:
    """For each source the multiplier of size at which its expected words meet the target.

    ``counted`` has the number of documents of each source and size. A step that leaves
    the interval known to hold the root is replaced by its middle.
    """
    low, high = dict.fromkeys(targets, -700.0), dict.fromkeys(targets, 700.0)
    at = dict.fromkeys(targets, 0.0)
    open_ = {s for s in targets if 0 < targets[s] < most * sizes[s]}
    at |= {s: 700.0 for s in targets if targets[s] >= most * sizes[s]}
    for _ in range(60):
        if not open_:
            break
        rate = F.exp(F.least(_lookup(at) * F.col("relative"), F.lit(math.log(most))))
        words = F.col("documents") * F.col("size") * rate
        slope = F.when(rate < most, words * F.col("relative")).otherwise(0.0)
        for row in counted.groupBy("source").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect():
            s = row["source"]
            if s not in open_:
                continue
            off = row["words"] - targets[s]
            if abs(off) <= TOLERANCE * targets[s]:
                open_.discard(s)
                continue
            (high if off > 0 else low)[s] = at[s]
            step = at[s] - off / row["slope"] if row["slope"] > 0 else math.inf
            at[s] = step if low[s] < step < high[s] else (low[s] + high[s]) / 2
            if high[s] - low[s] < 1e-12:
                open_.discard(s)
    return at


def _rounded(block: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies for the rates of one block, from long documents to short, carrying the error in words."""
    block = block.sort_values(["size", "doc_id"], ascending=[False, True])
    error, copies = 0.0, []
    for size, rate in zip(block["size"], block["rate"]):
        n = 0 if size == 0 else min(most, max(0, math.floor((rate * size + error) / size + 0.5)))
        error += (rate - n) * size
        copies.append(n)
    return block.assign(copies=copies)[["doc_id", "source", "size", "copies"]]


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words to
    take from its source) and ``copies`` (0 to ``most``). Sources should be few, as one row
    for each comes to the driver; documents can be any number.

    Null, empty and blank texts have size 0 and no copies. A null source is a source of its
    own. Repeated rows count each for itself, but rows alike in id and size may swap their
    copies. The result depends on the rows alone, not on how they are partitioned.
    """
    return mix_sizes(docs.select("doc_id", "source", text_size("text").alias("size")), weights, share, most)


def text_size(text: str) -> Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sizes(sized: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """The same as :func:`mix_sources` for documents whose ``size`` is known (doc_id, source, size)."""
    sized = keep(sized.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "size"),
                 "sizes")
    counted = sized.groupBy("source", "size").agg(F.count("*").alias("documents"))
    totals = {r["source"]: (r["words"], r["documents"]) for r in counted.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("words"), F.sum("documents").alias("documents")).collect()}
    sizes = {s: words for s, (words, _) in totals.items()}
    targets = source_targets(sizes, weights, share, most)
    # Sizes count relative to the mean of their source, which keeps multipliers near 1.
    mean = {s: max(1.0, words / n) for s, (words, n) in totals.items()}
    counted = keep(counted.withColumn("relative", F.col("size") / _lookup(mean)), "size-counts")
    multiplier = _multipliers(counted, sizes, targets, most)
    rate = F.exp(F.least(_lookup(multiplier) * F.col("size") / _lookup(mean), F.lit(math.log(most))))
    blocks = _lookup({s: math.ceil(n / BLOCK) for s, (_, n) in totals.items()}).cast("long")
    rated = sized.withColumn("rate", rate).withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), blocks))
    copies = rated.groupBy("source", "block").applyInPandas(
        lambda block: _rounded(block, most), "doc_id long, source string, size long, copies int")
    return copies.select("doc_id", "source", "size", _lookup(sizes).cast("long").alias("source_size"),
                         _lookup(targets).alias("target"), "copies")


def mixed_words_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each, with the size and target of its source."""
    return mix_sources(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
