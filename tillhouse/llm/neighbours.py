"""Nearest vectors by inner product, from navigable small-world graphs.

Vectors are dealt into shards by their ids. Each shard becomes a hierarchical graph, held as
flat arrays of neighbours, one array for each level. Queries walk every shard's graph from
its top level down, many at once, and the shards' results are merged.

One more coordinate lifts all vectors to the same length, so that the largest inner product
is also the smallest distance and the graph can be built by distance. Equal vectors share
a node.

Walks start from the most central vector. Vectors of very different length would blur one
another's distances, so a shard has a graph for each band of lengths, searched from the
longest band down; a query leaves out bands whose vectors are too short to matter to it.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillhouse.llm.storage import keep, read_table

K = 20
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
# Vectors in a shard, and queries that walk it in one task, about.
SHARD = 10_000
QUERIES = 10_000
TOGETHER = 256


def _diverse(close: np.ndarray, between: np.ndarray, most: int) -> np.ndarray:
    """Which candidates to link, nearest first: those nearer to the node than to any already linked.

    ``close`` (nodes, candidates) is in descending order, -inf where there is none;
    ``between`` holds the closeness of the candidates to one another.
    """
    chosen = np.zeros(close.shape, dtype=bool)
    for j in range(close.shape[1]):
        hidden = (chosen & (between[:, j] > close[:, j, None])).any(axis=1)
        chosen[:, j] = ~hidden & np.isfinite(close[:, j]) & (chosen.sum(axis=1) < most)
    return chosen


@dataclass
class Graph:
    """Lifted vectors and, for each level, the neighbours of each node (-1: none)."""

    vectors: np.ndarray
    levels: list[np.ndarray]
    entry: int

    def search(self, queries: np.ndarray, entry: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each query on one level, nearest first, and their closeness."""
        rows, links = np.arange(len(queries)), self.levels[level]
        nodes = np.full((len(queries), width), -1, dtype=np.int64)
        close = np.full((len(queries), width), -np.inf, dtype=np.float32)
        done = np.ones((len(queries), width), dtype=bool)
        seen = np.zeros((len(queries), len(self.vectors)), dtype=bool)
        nodes[:, 0], close[:, 0], done[:, 0] = entry, (queries * self.vectors[entry]).sum(axis=1), False
        seen[rows, entry] = True
        while True:
            waiting = np.where(done[rows], -np.inf, close[rows])
            pick = waiting.argmax(axis=1)
            going = np.isfinite(waiting[np.arange(len(rows)), pick])
            rows, pick = rows[going], pick[going]
            if not len(rows):
                return nodes, close
            done[rows, pick] = True
            near = links[nodes[rows, pick]]
            fresh = (near >= 0) & ~seen[rows[:, None], near]
            seen[rows[:, None], np.where(near >= 0, near, nodes[rows, pick][:, None])] = True
            score = np.where(fresh, np.einsum("qd,qnd->qn", queries[rows], self.vectors[near]), -np.inf)
            every = np.concatenate([close[rows], score], axis=1)
            order = np.argsort(-every, axis=1, kind="stable")[:, :width]
            close[rows] = np.take_along_axis(every, order, 1)
            nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], near], axis=1), order, 1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], ~fresh], axis=1), order, 1)

    def descend(self, queries: np.ndarray, to: int) -> np.ndarray:
        """For each query the nearest node found on the levels above ``to``."""
        at = np.full(len(queries), self.entry)
        for level in range(len(self.levels) - 1, to, -1):
            at = self.search(queries, at, level, 4)[0][:, 0]
        return at

    def link(self, nodes: np.ndarray, found: np.ndarray, close: np.ndarray, level: int) -> None:
        """Link new nodes to a diverse choice of what was found for them, and those back to them."""
        links = self.levels[level]
        chosen = self._choose(nodes, found, close, LINKS)
        links[nodes, :LINKS] = chosen
        source, column = np.nonzero(chosen >= 0)
        target, new = chosen[source, column], nodes[source]
        order = np.argsort(target, kind="stable")
        target, new = target[order], new[order]
        first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])) if len(target) else target
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        to = target[first]
        offers = np.full((len(to), links.shape[1] + (place.max() + 1 if len(place) else 0)), -1, dtype=np.int64)
        offers[:, :links.shape[1]] = links[to]
        offers[np.searchsorted(to, target), links.shape[1] + place] = new
        score = np.where(offers >= 0, np.einsum("qd,qnd->qn", self.vectors[to], self.vectors[offers]), -np.inf)
        order = np.argsort(-score, axis=1, kind="stable")[:, :2 * links.shape[1]]
        offers, score = np.take_along_axis(offers, order, 1), np.take_along_axis(score, order, 1)
        room = (offers >= 0).sum(axis=1) <= links.shape[1]
        links[to[room]] = offers[room, :links.shape[1]]
        links[to[~room]] = self._choose(to[~room], offers[~room], score[~room], links.shape[1])

    def _choose(self, nodes: np.ndarray, found: np.ndarray, close: np.ndarray, most: int) -> np.ndarray:
        close = np.where((found >= 0) & (found != nodes[:, None]), close, -np.inf)
        near = self.vectors[found]
        chosen = _diverse(close, near @ near.transpose(0, 2, 1), most)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
        out = np.where(np.take_along_axis(chosen, order, 1), np.take_along_axis(found, order, 1), -1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)


def build(vectors: np.ndarray) -> Graph:
    """The graph of distinct vectors, inserted in growing batches."""
    square = (vectors.astype(np.float64) ** 2).sum(axis=1)
    lifted = np.concatenate([vectors, np.sqrt(np.maximum(square.max() - square, 0))[:, None]], axis=1).astype(np.float32)
    draw = np.random.default_rng(0)
    top = (-np.log(1 - draw.random(len(vectors))) / np.log(LINKS)).astype(int)
    entry = int((lifted @ lifted.mean(axis=0)).argmax())
    top[entry] = top.max()
    graph = Graph(lifted, [np.full((len(vectors), 2 * LINKS if level == 0 else LINKS), -1, dtype=np.int64)
                           for level in range(top[entry] + 1)], entry)
    turn = np.concatenate([[entry], np.delete(np.arange(len(vectors)), entry)])
    at = 1
    while at < len(vectors):
        batch = turn[at:at + min(at, TOGETHER)]
        for level in range(top[entry], -1, -1):
            nodes = batch[top[batch] >= level]
            if not len(nodes):
                continue
            found, close = graph.search(lifted[nodes], graph.descend(lifted[nodes], level), level, BUILD_WIDTH)
            among = lifted[nodes] @ lifted[nodes].T  # the batch's own nodes are not in the graph yet
            among[np.triu_indices(len(nodes))] = -np.inf
            found = np.concatenate([found, np.where(np.isfinite(among), nodes[None], -1)], axis=1)
            close = np.concatenate([close, among], axis=1)
            order = np.argsort(-close, axis=1, kind="stable")[:, :BUILD_WIDTH]
            graph.link(nodes, np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1), level)
        at += len(batch)
    return graph


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1)  # squares of very long or short vectors would leave the range of numbers


def length_bands(vectors: np.ndarray) -> list[np.ndarray]:
    """The rows of vectors whose lengths differ by a factor of two at most, longest first."""
    length = np.log2(_lengths(vectors))
    band = (length.max() - length).astype(int)
    return [np.flatnonzero(band == k) for k in np.unique(band)]


def search_bands(bands: list[tuple[Graph, np.ndarray]], queries: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
    """For each query (band, nodes, scores) of the nearest vectors found in each band that can matter to it.

    A band can't when K vectors of longer bands are nearer than its longest could be.
    """
    found: list[list] = [[] for _ in queries]
    size, least = _lengths(queries), np.full(len(queries), -np.inf)
    lifted = np.pad(queries, ((0, 0), (0, 1))).astype(np.float32)
    for k, (graph, vectors) in enumerate(bands):
        open_to = np.flatnonzero(size * _lengths(vectors).max() >= least)
        for start in range(0, len(open_to), TOGETHER):
            part = open_to[start:start + TOGETHER]
            for i, nodes in zip(part, graph.search(lifted[part], graph.descend(lifted[part], 0), 0, SEARCH_WIDTH)[0]):
                nodes = nodes[nodes >= 0]
                found[i].append((k, nodes, vectors[nodes] @ queries[i]))
                scores = np.concatenate([score for _, _, score in found[i]])
                if len(scores) > K:  # one of them may be the query itself
                    least[i] = np.partition(scores, -K - 1)[-K - 1]
    return found


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("first")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    bands = length_bands(vectors)
    graphs = [(build(vectors[band].astype(np.float32)), vectors[band]) for band in bands]
    ids = [np.sort(x) for x in rows["ids"]]
    held = pickle.dumps((graphs, [[ids[i] for i in band] for band in bands]), protocol=5)
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "index": [held]})


def _search_shard(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    out: list[tuple] = []
    if index.empty or queries.empty:
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"score": float})
    graphs, ids = pickle.loads(index["index"].iloc[0])
    wanted = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    for query_id, found in zip(queries["query_id"], search_bands(graphs, wanted)):
        near = [(-s, i) for band, nodes, score in found for s, node in zip(score, nodes) for i in ids[band][node] if i != query_id]
        out += [(query_id, i, -s) for s, i in sorted(near)[:K]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The K nearest of ``vectors`` (vec_id, embedding) for each of ``queries`` (the same columns).

    Nearness is the inner product, computed in double precision on the vectors as given;
    a query is not its own neighbour. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, nearest first and ties to the smaller vec_id.

    The search is approximate. Vectors that are null or all zero, or hold nulls, NaN or
    infinities, take no part, nor do those without an id or whose length is not the most
    common one. Rows repeated exactly count once. Other columns are ignored.
    """
    def sound(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()

    own = keep(sound(vectors), "vectors")
    length = own.agg(F.mode(F.size("vector"), True)).first()[0]
    own, asked = own.filter(F.size("vector") == length), sound(queries).filter(F.size("vector") == length)
    # No query returns more than K of a set of equal vectors, besides itself.
    same = Window.partitionBy("vector").orderBy("vec_id")
    nodes = own.withColumn("nth", F.row_number().over(same)).filter(F.col("nth") <= K + 1).groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.collect_list("vec_id").alias("ids"))
    nodes = keep(nodes, "distinct-vectors")
    shards, blocks = max(1, -(-nodes.count() // SHARD)), max(1, -(-asked.count() // QUERIES))
    index = keep(nodes.withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int")).groupBy("shard")
                 .applyInPandas(_build_shard, "shard int, index binary"), "graphs")

    def to_all(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    index = index.withColumn("block", to_all(blocks))
    asked = asked.select(F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(
        "block"), to_all(shards).alias("shard"))
    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        _search_shard, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= K).select(
        "query_id", "rank", "vec_id", "score")


def nearest_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest of all ``embeddings`` for every one whose vec_id is divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
