"""Document quality by a naive Bayes support vector machine.

Each text becomes a set of hashed n-gram indicators: byte trigrams of the whole text
and patterns of repeated words. An indicator is scaled by the log ratio of its smoothed
counts in good and bad training texts, and a linear hinge-loss model is fitted on the
scaled indicators by dual coordinate descent. A logistic curve, fitted on training
texts kept aside, turns margins into scores from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillhouse.llm.storage import read_table
from tillhouse.llm.words import small_batches, text_bytes, word_hashes

FEATURES = 1 << 18
# Labelled documents the model is fitted on, at most: those with the smallest hashes of their ids.
TRAINING_ROWS = 6000
ACCEPT = 0.3


def _indicators(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the distinct hashed n-grams it holds."""
    data, offsets = text_bytes(column)
    words, rows = word_hashes(data, offsets)
    codes = data.astype(np.uint32)
    grams = codes[:-2] * np.uint32(65536) + codes[1:-1] * np.uint32(256) + codes[2:] if len(codes) > 2 else codes[:0]
    grams = (grams * np.uint32(2654435761)) >> np.uint32(14)
    # For each word, which of the three words before it are the same.
    same = np.zeros(len(words), dtype=np.uint32)
    for back in (1, 2, 3):
        same[back:] |= (words[back:] == words[:-back]).astype(np.uint32) << np.uint32(back - 1)
    last = np.zeros(FEATURES, dtype=np.int64)
    for i in range(len(offsets) - 1):
        own = np.concatenate([grams[offsets[i]:max(offsets[i], offsets[i + 1] - 2)],
                              np.uint32(1) + np.unique(same[rows[i] + 3:rows[i + 1]])])
        order = np.arange(len(own))
        last[own] = order
        yield own[last[own] == order]


def _training_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 2):
        found = [np.sort(x).astype(np.uint32).tobytes() for x in _indicators(batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                         names=["order", "label", "indicators"])


def hinge_by_coordinates(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0,
                         rounds: int = 12) -> np.ndarray:
    """Weights of a linear hinge-loss model on unit-length scaled indicator rows, by dual coordinate descent.

    ``labels`` are +1 and -1. The rarer class weighs more, so that both count alike.
    """
    weights, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    length = np.array([max(1e-9, np.sqrt((scale[x] ** 2).sum())) for x in rows])
    good = (labels > 0).mean()
    most = cost * np.where(labels > 0, 0.5 / good, 0.5 / (1 - good))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            x = scale[rows[i]] / length[i]
            step = np.clip(alpha[i] + 1 - labels[i] * (weights[rows[i]] @ x), 0, most[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * labels[i] * x
    return weights


def _margins(rows, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    product, square = weights * scale, scale ** 2
    return np.array([product[x].sum() / max(1e-9, np.sqrt(square[x].sum())) for x in rows])


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins, with targets drawn in from 0 and 1."""
    good = labels > 0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, beta = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(float(beta[0]), 0.0), float(beta[1])


@dataclass
class Scorer:
    """A fitted model: scores an Arrow text column."""

    offset: float
    slope: float = 0.0
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    def __call__(self, column: pa.Array) -> np.ndarray:
        margins = np.zeros(len(column)) if self.scale is None else _margins(_indicators(column), self.scale, self.weights)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Scorer:
    """Fit the model on at most ``training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Rows with a null are left
    out; a document labelled both ways counts as bad. With no labels at all every text
    scores 0.5, with labels of one class the share of that class, smoothed.
    """
    chosen = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")).withColumn("order", F.xxhash64("doc_id")).orderBy(
        "order", "doc_id").limit(training_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("order", "label", "text")
    sample = sorted(sample.mapInArrow(_training_batches, "order long, label int, indicators binary").collect())
    rows = [np.frombuffer(r["indicators"], dtype=np.uint32) for r in sample]
    signs = np.array([1.0 if r["label"] == 1 else -1.0 for r in sample])
    aside = np.arange(len(rows)) % 5 == 4
    fitted = [x for x, a in zip(rows, aside) if not a]
    if len(set(signs[~aside])) < 2:
        return Scorer(offset=float(np.log(((signs > 0).sum() + 1) / ((signs < 0).sum() + 1))))
    counts = {sign: np.ones(FEATURES) for sign in (1.0, -1.0)}
    for x, sign in zip(fitted, signs[~aside]):
        counts[sign][x] += 1
    scale = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    weights = hinge_by_coordinates(fitted, signs[~aside], scale)
    held = [x for x, a in zip(rows, aside) if a]
    slope, offset = _logistic(_margins(held, scale, weights), signs[aside]) if len(set(signs[aside])) == 2 else (4.0, 0.0)
    return Scorer(offset, slope, scale.astype(np.float32), weights.astype(np.float32))


def _score_batches(model, text: int) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.value
        for batch in small_batches(batches, text):
            scores = pa.array(np.asarray(scorer(batch.column(text)), dtype=np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])
    return score


def score_quality(docs: DataFrame, scorer: Scorer, *carried: str) -> DataFrame:
    """The columns ``carried`` of ``docs`` with ``text`` and its ``score``, over whole texts; null counts as empty."""
    docs = docs.select(*carried, "text")
    schema = StructType([*docs.schema, StructField("score", DoubleType())])
    return docs.mapInArrow(_score_batches(docs.sparkSession.sparkContext.broadcast(scorer), len(carried)), schema)


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled four fifths.

    Returns ``doc_id``, ``held_out``, ``score`` (higher: better) and ``predicted`` (1 from 0.3 on).
    """
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    scorer = fit_quality(docs, labels.filter(~held_out("doc_id")))
    return score_quality(docs, scorer, "doc_id").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
