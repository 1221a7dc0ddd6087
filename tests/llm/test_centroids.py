import hashlib
import math
import random

import numpy as np

from tillhouse.llm.centroids import cluster_vectors, nearest, vector_clusters_query, walsh_hadamard


def plain_clusters(rows, count=16, rounds=3):
    """Vectors compared with every centroid, component by component, in Python's integers."""
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), [str(x) for x in r[1]]))
    centroids = [v for _, v in start[:count]]

    def assign():
        out = []
        for i, v in kept:
            distance, k = min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
            out.append((i, k, distance))
        return out

    for _ in range(rounds):
        members = {}
        for (_, v), (_, k, _) in zip(kept, assign()):
            members.setdefault(k, []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(column) // len(vs) for column in zip(*vs)]
    final = assign()
    inertia = {}
    for _, k, d in final:
        inertia[k] = inertia.get(k, 0) + d
    return sorted((i, k, d, inertia[k], sum(inertia.values()), centroids[k]) for i, k, d in final)


def found(df):
    return sorted((r["vec_id"], r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], [int(x) for x in r["centroid"]])
                  for r in df.collect())


def table(spark, rows, partitions=4):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(partitions)


def test_transform_keeps_distances_and_starts_coarse():
    rng = np.random.default_rng(1)
    a = rng.integers(-90, 90, (30, 64))
    t = walsh_hadamard(a)
    assert (((t[0] - t) ** 2).sum(axis=1) == 64 * ((a[0] - a) ** 2).sum(axis=1)).all()
    assert (t[:, 0] == a.sum(axis=1)).all()
    assert (t[:, 0] + t[:, 1] == 2 * a[:, :32].sum(axis=1)).all()


def test_ties_go_to_the_first_centroid():
    centroids = np.zeros((4, 64), dtype=np.int64)
    centroids[1, 5], centroids[2, 5], centroids[3, 9] = 2, 2, 2
    points = np.zeros((3, 64), dtype=np.int64)
    points[0, 5], points[1, 5] = 1, 3
    number, distance = nearest(points, centroids)
    assert number.tolist() == [0, 1, 0] and distance.tolist() == [1, 1, 0]


def test_clusters_are_those_of_a_plain_search(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(400)]
    rows = [(i, np.array(v, dtype=np.float32).tolist()) for i, v in rows]
    rows += [(7, rows[7][1]), (1000, None), (1001, []), (1002, [1.0] * 63), (1003, [1.0] * 65), (1004, [0.5] * 63 + [None]),
             (1005, [float("nan")] + [0.0] * 63), (1006, [float("inf")] + [0.0] * 63), (-3, [-0.0] * 64)]
    assert found(cluster_vectors(table(spark, rows))) == plain_clusters(rows)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2 ** 18 * ((i * j) % 7 - 3)) for j in range(64)]) for i in range(40)]
    assert found(cluster_vectors(table(spark, rows), 3)) == plain_clusters(rows, 3)
    beyond = cluster_vectors(table(spark, [(1, [1e20] * 64), (2, [-1e20] * 64), (3, [0.0] * 64)]), 1, 0).collect()
    assert sorted((r["distance"] is None, r["inertia"]) for r in beyond) == [(False, None), (True, None), (True, None)]


def test_few_or_no_vectors(spark):
    rows = [(i, [float(i)] * 64) for i in range(3)]
    assert found(cluster_vectors(table(spark, rows))) == plain_clusters(rows)
    assert cluster_vectors(table(spark, [])).collect() == []
    assert cluster_vectors(table(spark, [(1, None)])).collect() == []


def test_embeddings(spark, smallest):
    rows = spark.read.parquet(f"{smallest}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected = [(i, k, d, ci, t, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                for i, k, d, ci, t, c in plain_clusters([tuple(r) for r in rows])]
    result = vector_clusters_query(spark, smallest)
    assert result.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(tuple(r) for r in result.collect()) == expected
