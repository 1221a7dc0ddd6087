import numpy as np
import pytest

from tillhouse.llm import neighbours
from tillhouse.llm.neighbours import nearest

COLUMNS = "vec_id long, embedding array<float>, label int"


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 500)
    monkeypatch.setattr(neighbours, "QUERIES", 20)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1200, 12)).astype(np.float32) * draw.uniform(0.5, 2, size=(1200, 1)).astype(np.float32)
    vectors[300:400] = vectors[300]  # one vector many times over
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2020, [0.0] * 12, 0), (2040, [float("nan")] * 12, 0), (2060, [1.0, None] * 6, 0), (2080, [1.0] * 5, 0),
           (2100, [float("inf")] * 12, 0), (None, [1.0] * 12, 0), rows[0]]
    table = spark.createDataFrame(rows + odd, COLUMNS).repartition(4)
    found: dict = {}
    for r in sorted(nearest(table, table.filter("vec_id % 20 = 0")).collect()):
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1200, 20))
    wide, hits = vectors.astype(float), 0
    for query, got in found.items():
        score = wide @ wide[query]
        best = [i for i in np.lexsort((np.arange(1200), -score)) if i != query][:20]
        assert [g[0] for g in got] == list(range(1, 21)) and np.allclose([g[2] for g in got], score[[g[1] for g in got]])
        assert got == sorted(got, key=lambda g: (-g[2], g[1]))
        hits += len({g[1] for g in got} & set(best))
    assert hits >= 0.9 * 20 * len(found)


@pytest.mark.parametrize("lengths", ["equal", "first 10 times longer", "first 100 times longer", "log-normal"])
def test_recall_for_vectors_of_any_length(lengths):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "log-normal":
        vectors *= draw.lognormal(size=(4000, 1))
    elif lengths != "equal":
        vectors[0] *= int(lengths.split()[1])
    queries, bands = vectors[7::20], neighbours.length_bands(vectors)
    found = neighbours.search_bands([(neighbours.build(vectors[b].astype(np.float32)), vectors[b]) for b in bands], queries)
    best, hits = np.argsort(-(queries @ vectors.T), axis=1)[:, :20], 0
    for near, expected in zip(found, best):
        scored = sorted((-s, i) for band, nodes, score in near for s, i in zip(score, bands[band][nodes]))[:20]
        hits += len({i for _, i in scored} & set(expected))
    assert hits >= 0.93 * best.size


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 0.0], 0), (2, [1.0, 0.0], 0)], COLUMNS)
    assert [tuple(r) for r in nearest(few, few.filter("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 2, 1.0), (0, 2, 1, 0.5)]
    none = spark.createDataFrame([], COLUMNS)
    assert nearest(none, none).collect() == []
