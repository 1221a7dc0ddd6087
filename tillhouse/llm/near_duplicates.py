"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. One pass over the texts gives each document its number of distinct word shingles,
   a fingerprint of the set, and a sketch. The sketch deals the shingle hashes into
   buckets and keeps for the smallest hash of each bucket its count of leading zeros
   and the bits that follow (6 + 10 bits instead of 64). For the bands of step 3 an empty
   bucket takes the shingle that comes first in an order of its own over the whole set,
   so short texts fill all bands, each bucket independently of the others.
2. Documents with equal sets form one class, which the smallest doc_id represents.
   Only representatives go on.
3. Registers are banded. Within a bucket, sketches are compared in square blocks, so
   no large bucket sits in one task. Similarity is estimated with a correction for
   chance collisions of the short registers; only pairs for which the threshold stays
   within reach go on. The first round takes a maximum spanning forest of each bucket.
   Where its confirmed links leave a bucket in several components, a second round tests
   every plausible pair between them, so no pair of a bucket is passed over.
4. All links are confirmed on the full shingle sets of the whole texts.
5. Connected components over the confirmed links give the groups.

With 48 bands of 5 registers, a pair at exactly 0.75 shares no band in about 2 of a
million cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from tillhouse.llm.graph import components
from tillhouse.llm.storage import keep, read_table
from tillhouse.llm.words import mix, shingle_hashes, small_batches, text_bytes, word_hashes

WIDTH = 5
PERCENT = 75
BANDS, ROWS = 48, 5
BUCKET_BITS = 8
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY = 0xFFFF
# Pairs are dropped on their estimate only when it lies so many standard errors below the threshold.
MARGIN = 4.0
# Members of a bucket in one block, and pairs with one common document that one task confirms.
BLOCK = 1024
STAR = 256

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"


# An odd factor for each register that goes into a band: it orders all hashes anew.
_ORDERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BUCKETS = np.arange(REGISTERS, dtype=np.uint64)


def sketch_of(hashes: np.ndarray) -> np.ndarray:
    """The registers of a sorted array of distinct 64-bit hashes; EMPTY where no hash falls."""
    first = np.searchsorted(hashes, _BUCKETS << np.uint64(64 - BUCKET_BITS))
    least = hashes[np.minimum(first, len(hashes) - 1)]
    full = (first < len(hashes)) & (least >> np.uint64(64 - BUCKET_BITS) == _BUCKETS)
    fraction, exponent = np.frexp((least << np.uint64(BUCKET_BITS)).astype(np.float64) + 1.0)
    zeros = np.clip(64 - exponent, 0, 62)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return np.where(full, zeros << MANTISSA_BITS | mantissa, EMPTY).astype(np.uint16)


def bands_of(registers: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the sketch of ``hashes``.

    Where a register is empty, the hash that comes first in the order of that register stands in.
    """
    rows = registers[:BANDS * ROWS].astype(np.uint64)
    empty = np.flatnonzero(rows == EMPTY)
    if len(empty):
        rows[empty] = hashes[(_ORDERS[empty, None] * hashes).argmin(axis=1)]
    rows = rows.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for j in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, j])
    return key.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches, or 0 where the threshold is out of reach.

    ``a`` and ``b`` hold registers along the last axis; ``n`` and ``m`` are the set sizes.
    Equal registers count against those that either set fills, less the share that short
    registers of unrelated hashes have in common. The registers sample the union without
    repeats, so the error shrinks as they come to cover it.
    """
    t = PERCENT / 100
    filled = ((a != EMPTY) | (b != EMPTY)).sum(axis=-1)
    equal = (a == b).sum(axis=-1) - (a.shape[-1] - filled)
    chance = 0.72 * n * m / (n + m) ** 2 / (1 << MANTISSA_BITS)
    estimate = (equal / filled - chance) / (1 - chance)
    union = (n + m) / (1 + t)
    error = np.sqrt(t * (1 - t) / filled * np.clip(1 - filled / union, 0, 1)) + 0.5 / filled
    near = (estimate >= t - MARGIN * error) & (np.minimum(n, m) * 100 >= PERCENT * np.maximum(n, m))
    return np.where(near, np.maximum(estimate, 0.01), 0.0)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        words, rows = word_hashes(*text_bytes(batch.column(1)))
        counts, sums, sketches, bands = [], [], [], []
        for shingles in shingle_hashes(words, rows, WIDTH):
            distinct = np.unique(shingles)
            counts.append(len(distinct))
            sums.append((distinct.sum(dtype=np.uint64), mix(distinct).sum(dtype=np.uint64)))
            registers = sketch_of(distinct) if len(distinct) else None
            sketches.append(None if registers is None else registers.tobytes())
            bands.append(None if registers is None else bands_of(registers, distinct))
        sums = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
             pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"])


def _registers(sketches: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), dtype=np.uint16).reshape(-1, REGISTERS)


@F.pandas_udf(BooleanType())
def _plausible(a: pd.Series, b: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    return pd.Series(similarity(_registers(a), _registers(b), n.to_numpy(float), m.to_numpy(float)) > 0)


def _pairs(a, b) -> pd.DataFrame:
    return pd.DataFrame({"a": np.asarray(a, dtype=np.int64), "b": np.asarray(b, dtype=np.int64)})


def _tree(block: pd.DataFrame) -> pd.DataFrame:
    """The plausible pairs of a maximum spanning forest by estimated similarity: fewer than members."""
    registers, ids, n = _registers(block["sketch"]), block["rep"].to_numpy(), block["n"].to_numpy(float)
    best, parent, inside = np.zeros(len(ids)), np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=bool)
    at, found = 0, []
    for _ in range(len(ids) - 1):
        inside[at] = True
        close = similarity(registers, registers[at], n, n[at])
        closer = close > best
        best[closer], parent[closer] = close[closer], at
        at = int(np.where(inside, -1.0, best).argmax())
        if best[at] > 0:
            found.append((ids[parent[at]], ids[at]))
    return _pairs([max(x) for x in found], [min(x) for x in found])


def _linked(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted sets of shingle hashes reach the threshold."""
    union = len(np.union1d(one, other))
    return 100 * (len(one) + len(other) - union) >= PERCENT * union


def _between_groups(block: pd.DataFrame) -> pd.DataFrame:
    """Links between members in different components, each tested in the first band that its members share."""
    registers, ids, n = _registers(block["sketch"]), block["rep"].to_numpy(), block["n"].to_numpy(float)
    group, bands, band = block["component"].to_numpy(), np.stack(block["bands"]), block["band"].iloc[0]
    sets = [np.frombuffer(x, dtype=np.uint64) for x in block["shingles"]]
    found = []
    for i in range(len(ids)):
        other = np.flatnonzero((group != group[i]) & (ids < ids[i]))
        other = other[similarity(registers[other], registers[i], n[other], n[i]) > 0]
        shared = bands[other] == bands[i]
        other = other[bands[i][shared.argmax(axis=1)] == band]
        found += [(ids[i], ids[j]) for j in other if _linked(sets[i], sets[j])]
    return _pairs([x[0] for x in found], [x[1] for x in found])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        shingles = shingle_hashes(*word_hashes(*text_bytes(batch.column(1))), WIDTH)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([np.unique(x).tobytes() for x in shingles], pa.binary())], names=["rep", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets reach the threshold. The set of ``b`` comes before those compared with it."""
    centre, centre_sets = None, []
    for batch in batches:
        part, b, a, compared = (batch.column(i).to_pylist() for i in range(4))
        found = []
        for key, other, is_compared, own in zip(zip(b, part), a, compared, batch.column(4)):
            own = np.frombuffer(own.as_buffer(), dtype=np.uint64)
            if is_compared:
                if any(_linked(own, one) for one in centre_sets):
                    found.append((other, key[0]))
            else:
                centre_sets = [*centre_sets, own] if centre == key else [own]
                centre = key
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _confirmed(full: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that reach the threshold on the full sets in ``full``."""
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / STAR).alias("parts"))
    pairs = pairs.join(parts, "b").withColumn("part", F.pmod(F.xxhash64("a"), "parts"))
    wanted = pairs.select("part", "b", "a", F.lit(True).alias("compared")).unionByName(
        pairs.select("part", "b", F.col("b").alias("a"), F.lit(False).alias("compared")).distinct())
    return wanted.join(full.withColumnRenamed("rep", "a"), "a").select(
        "part", "b", "a", "compared", "shingles").repartition("b", "part").sortWithinPartitions(
        "b", "part", "compared").mapInArrow(_confirm, "a long, b long")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each bucket into pairs of blocks (i, j), so that any two meet in one of them."""
    own = F.pmod(F.xxhash64("rep"), "blocks").cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
        F.least(x, "own").alias("i"), F.greatest(x, "own").alias("j")))
    return members.withColumn("own", own).withColumn("at", F.explode(met)).select("*", "at.i", "at.j").drop(
        "own", "at", "blocks")


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed links (a, b) between the representatives in ``sets``, enough to join every group."""
    members = keep(sets.select(F.explode("bands").alias("band"), "rep"), "bands").distinct()
    buckets = keep(members.groupBy("band").agg(F.min("rep").alias("b"), F.max("rep").alias("a"),
                                               F.count("*").alias("size")).filter("size > 1"), "buckets")
    sketches = sets.select("rep", F.col("n_shingles").alias("n"), "sketch", "bands")
    twos = buckets.filter("size = 2").select("a", "b").distinct()
    for side in ("a", "b"):
        twos = twos.join(sketches.select(*(F.col(c).alias(f"{c}_{side}") for c in ("rep", "n", "sketch"))),
                         F.col(side) == F.col(f"rep_{side}"))
    twos = twos.filter(_plausible("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b")

    crowded = keep(members.join(buckets.filter("size > 2").select(
        "band", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")), "band"), "crowded")
    trees = _in_blocks(crowded).join(sketches.drop("bands"), "rep").groupBy("band", "i", "j").applyInPandas(
        _tree, "a long, b long")
    tested = keep(twos.unionByName(trees).filter("a > b").distinct(), "pairs")

    # The ids grow with the corpus, so they are never broadcast: the texts are joined by a shuffle, once.
    compared = tested.select(F.col("a").alias("doc_id")).union(tested.select("b")).union(crowded.select("rep")).distinct()
    full = keep(docs.join(compared.hint("merge"), "doc_id").select("doc_id", "text").mapInArrow(
        _set_batches, "rep long, shingles binary"), "full-sets")
    links = keep(_confirmed(full, tested), "confirmed")

    reached = crowded.join(components(links).withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    split = reached.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    rest = _in_blocks(reached.join(split.select("band"), "band")).join(sketches, "rep").join(full, "rep").groupBy(
        "band", "i", "j").applyInPandas(_between_groups, "a long, b long")
    return links.unionByName(keep(rest, "rest"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): its near-duplicate group.

    Returns ``doc_id``, ``n_shingles`` (size of its set of distinct 5-word shingles),
    ``component_id`` (smallest doc_id reachable over links of similarity 0.75 or more)
    and ``kept`` (whether it is that document).

    A text of one to four words is a single shingle. Null, empty and blank texts have
    no shingles, link with nothing and are kept. Repeated rows stay repeated. Rows
    without a doc_id link with nothing, have no component and are kept. Other columns
    are ignored. Where one doc_id has several texts, links of any of them count for all.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = keep(docs.mapInArrow(_sketch_batches, SKETCH_SCHEMA), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    filled = every.filter("n_shingles > 0 and doc_id is not null")
    sets = keep(filled.groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("sketch").alias("sketch"),
                                          F.first("bands").alias("bands")), "sets")
    copies = filled.select("doc_id", *same).join(sets.select("rep", *same), same).select(
        F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    groups = components(_links(docs, sets).unionByName(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return every.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole texts of ``documents``."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
