"""Exact clustering of vectors around centroids, with most comparisons broken off early.

Components become integers, so every sum and distance is exact and does not depend on how
the vectors are spread over tasks. The search for the nearest centroid works on
Walsh-Hadamard coefficients: the transform keeps squared distances but for a constant factor, and its
first coefficients describe a vector coarsely. Differences are added up from coarse to fine, and a centroid
whose sum so far exceeds the whole distance of another one is out.

A round of the clustering is one pass over the vectors; what reaches the driver are the
sums of each cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillhouse.llm.storage import keep, read_table

DIMENSIONS = 64
# A component x becomes the integer floor(SCALE * x).
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
# Coefficients compared before centroids are thrown out, again and again until all are.
LEVELS = (8, 16, 32, DIMENSIONS)
# Integers up to this size keep all sums of the search within 64 bits; others are worked on as Python's.
SMALL = 1 << 24
# Vectors compared at once, which bounds the memory of a task.
BLOCK = 8192


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row, coarse coefficients first: the first 2^k give the sums of 2^k equal parts."""
    n, size = vectors.shape
    out = vectors.reshape(n, 1, size)
    while out.shape[2] > 1:
        # Each part splits into the sums and the differences of its halves, which follow all coarser ones.
        left, right = out[:, :, :out.shape[2] // 2], out[:, :, out.shape[2] // 2:]
        out = np.concatenate([left + right, left - right], axis=1)
    return out.reshape(n, size)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each row; of equally near ones the first."""
    x, c = walsh_hadamard(vectors), walsh_hadamard(centroids)
    coarse = LEVELS[0]
    so_far = ((x[:, None, :coarse] - c[None, :, :coarse]) ** 2).sum(axis=2)
    # The whole distance of the centroid that looks nearest is the mark that others must not exceed.
    mark = ((x - c[so_far.argmin(axis=1).astype(np.int64)]) ** 2).sum(axis=1)
    row, number = np.nonzero(so_far <= mark[:, None])
    so_far = so_far[row, number]
    for start, end in zip(LEVELS[:-1], LEVELS[1:]):
        so_far = so_far + ((x[row, start:end] - c[number, start:end]) ** 2).sum(axis=1)
        left = so_far <= mark[row]
        row, number, so_far = row[left], number[left], so_far[left]
    # What is left has the distance of the mark or less: take the least, then the smallest number.
    order = np.lexsort((number, so_far, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return number[first], so_far[first] // vectors.shape[1]


def _integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are whole vectors, and those vectors as integers."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    right = np.flatnonzero(lengths == DIMENSIONS)
    flat = column.take(pa.array(right)).flatten()
    values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)  # nulls become NaN
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * SCALE)
    if scaled.size and np.abs(scaled).max() >= SMALL:
        integers = np.array([[int(v) for v in row] for row in scaled.tolist()], dtype=object)
    else:
        integers = scaled.astype(np.int64)
    return right[finite], integers


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            rows, integers = _integers(part.column(1))
            if len(rows):
                yield part.column(0).take(pa.array(rows)), integers


def _keep_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, vectors in _vectors(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array([",".join(map(str, v)) for v in vectors.tolist()])], names=["vec_id", "components"])


def _sums(centroids: np.ndarray) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), DIMENSIONS), dtype=object)
        counts = np.zeros(len(centroids), dtype=np.int64)
        for _, vectors in _vectors(batches):
            number, _ = nearest(vectors, centroids)
            for k in np.unique(number).tolist():
                totals[k] += vectors[number == k].sum(axis=0).astype(object)
                counts[k] += int((number == k).sum())
        used = np.flatnonzero(counts)
        columns = [pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())]
        columns += [pa.array([Decimal(v) for v in totals[used, i]], pa.decimal128(38, 0)) for i in range(DIMENSIONS)]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", *(f"c{i}" for i in range(DIMENSIONS))])
    return add


def _assign(centroids: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _vectors(batches):
            number, distance = nearest(vectors, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(number, pa.int32()), pa.array([_long(d) for d in distance.tolist()], pa.int64())],
                names=["vec_id", "cluster", "distance"])
    return assign


def _long(value: int) -> int | None:
    return value if value < 1 << 63 else None


def _first_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """The vectors with the smallest hashes of their ids, in the order of the hashes."""
    chosen = vectors.mapInArrow(_keep_whole, "vec_id long, components string") \
        .withColumn("hash", F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)) \
        .orderBy(F.col("hash").asc_nulls_last(), "components").limit(count).collect()
    return _compact([[int(v) for v in row["components"].split(",")] for row in chosen])


def _compact(rows: list[list[int]]) -> np.ndarray:
    """Centroids in 64-bit integers where they are small enough for it."""
    centroids = np.array(rows, dtype=object).reshape(-1, DIMENSIONS)
    return centroids.astype(np.int64) if all(abs(v) < SMALL for row in rows for v in row) else centroids


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) around ``count`` centroids, improved ``rounds`` times.

    The centroids start as the vectors whose ids have the smallest hashes. In each round a
    centroid moves to the mean of its vectors, rounded down; one without vectors stays. Returns for each vector

    * ``vec_id``, ``cluster`` (the number of its centroid) and ``distance``, squared
    * ``cluster_inertia`` and ``inertia``: distances summed over its cluster and over all
    * ``centroid``: the components of its centroid

    Only vectors of 64 finite components take part. Repeated rows count each for itself;
    vectors without an id are clustered like others but start no centroid while there are
    enough with one. If there are fewer vectors than centroids, each starts one. Components may be up to 10^27 in size; a distance or sum
    beyond the range of a long is null. Other columns are ignored.
    """
    spark, vectors = vectors.sparkSession, vectors.select("vec_id", "embedding")
    centroids = _first_centroids(vectors, count)
    names = [f"c{i}" for i in range(DIMENSIONS)]
    sums = "cluster int, n long, " + ", ".join(f"{c} decimal(38,0)" for c in names)
    for _ in range(rounds if len(centroids) else 0):
        moved = [[int(v) for v in c] for c in centroids]
        for row in vectors.mapInArrow(_sums(centroids), sums).groupBy("cluster").agg(
                F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in names)).collect():
            moved[row["cluster"]] = [int(row[c]) // row["n"] for c in names]
        centroids = _compact(moved)
    assigned = keep(vectors.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), "clusters") \
        if len(centroids) else spark.createDataFrame([], "vec_id long, cluster int, distance long")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(
        F.when(F.count("distance") == F.count("*"), F.sum(F.col("distance").cast("decimal(38,0)"))).alias("total")).collect()}
    total = None if None in inertia.values() else sum(map(int, inertia.values()))
    summary = [(k, _long(int(v)) if v is not None else None, _long(total) if total is not None else None, [str(c) for c in centroids[k]])
               for k, v in inertia.items()]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid array<string>")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.col("centroid").cast("array<decimal(38,0)>").alias("centroid"))


def vector_clusters_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, with a checksum of its centroid."""
    clusters = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    return clusters.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
