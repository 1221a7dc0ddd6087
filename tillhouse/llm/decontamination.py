"""Benchmark passages in documents, found by greedy string tiling.

The words of all benchmark items are hashed, and so are their runs of a few words, the
seeds. A document that shares a seed with an item is tiled against it: the longest match
of words that is not yet covered is marked again and again until none of seed length is
left. The share of the item's words that is covered tells how much of it the document
holds, in whatever order its parts appear.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillhouse.llm.storage import read_table
from tillhouse.llm.words import mix, small_batches, text_bytes, word_hashes

SEED_WORDS = 5
COVERAGE = 0.5
# Words of benchmark items sent to all executors at once; a larger benchmark takes several passes.
BLOCK_WORDS = 2_000_000
# Pairs of equal seeds joined into matches at once, to bound memory for texts that repeat themselves.
PAIRS_AT_ONCE = 1_000_000

SCHEMA = "doc_id long, item_id long, matched_words int, item_words int, coverage double"


def _running(words: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``width`` words."""
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for j in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[j:j + len(runs)]
    return mix(runs)


@dataclass
class Items:
    """Benchmark items with their seeds in ascending order of hash.

    ``starts`` tells where each item begins in the words of all items (one more than items),
    ``places`` where each seed does.
    """

    ids: list
    starts: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    near: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list) -> Items:
        words, starts = word_hashes(*text_bytes(pa.array(texts, pa.string())))
        seeds = _running(words, SEED_WORDS)
        places = np.arange(len(seeds))
        inside = places + SEED_WORDS <= starts[np.searchsorted(starts, places, "right")]
        seeds, places = seeds[inside], places[inside]
        order = np.argsort(seeds, kind="stable")
        near = np.zeros(1 << 20, dtype=bool)  # a quick test that most runs of a text fail
        near[seeds >> np.uint64(44)] = True
        return cls(ids, starts, seeds[order], places[order], near)


def tiled(runs: list[tuple[int, int, int]], covered_text: dict, covered_item: np.ndarray) -> None:
    """Mark matches (length, start in text, start in item), longest first, without overlaps."""
    heap = [(-length, a, b) for length, a, b in runs]
    heapq.heapify(heap)
    while heap:
        length, a, b = heapq.heappop(heap)
        length, start = -length, 0
        free = [not (covered_item[b + i] or (a + i) in covered_text) for i in range(length)] + [False]
        parts = []
        for i, is_free in enumerate(free):
            if not is_free:
                if i - start >= SEED_WORDS:
                    parts.append((i - start, a + start, b + start))
                start = i + 1
        if parts and parts[0][0] == length:
            covered_item[b:b + length] = True
            covered_text.update(dict.fromkeys(range(a, a + length)))
        else:
            for part in parts:
                heapq.heappush(heap, (-part[0], *part[1:]))


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, one range after another."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _joined(place: np.ndarray, other: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join rows of ``seeds`` equal seeds that follow one another in both texts."""
    order = np.lexsort((place, place - other))
    place, other, seeds = place[order], other[order], seeds[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(place) != seeds[:-1]) | (np.diff(other) != seeds[:-1])]))
    return place[new], other[new], np.add.reduceat(seeds, new)


def _matches(other: np.ndarray, first: np.ndarray, count: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int]]:
    """All matches (length, start in text, start in item) of an item.

    Its seeds at ``other`` stand in the text at ``places[first:first + count]``.
    """
    parts = []
    for part in np.split(np.arange(len(other)), np.flatnonzero(np.diff(np.cumsum(count) // PAIRS_AT_ONCE)) + 1):
        place = places[_ranges(first[part], count[part])]
        parts.append(_joined(place, np.repeat(other[part], count[part]), np.ones(len(place), dtype=np.int64)))
    place, other, seeds = parts[0] if len(parts) == 1 else _joined(*(np.concatenate(x) for x in zip(*parts)))
    return list(zip((seeds + SEED_WORDS - 1).tolist(), place.tolist(), other.tolist()))


def _covered(runs: np.ndarray, places: np.ndarray, bench: Items, coverage: float) -> Iterator[tuple[int, int, int]]:
    """Items (number, words covered, words) of which a text with the seeds ``runs`` at ``places`` holds enough."""
    order = np.argsort(runs, kind="stable")
    places = places[order]
    runs, first, count = np.unique(runs[order], return_index=True, return_counts=True)
    low = np.searchsorted(bench.seeds, runs, "left")
    equal = np.searchsorted(bench.seeds, runs, "right") - low
    at, run = bench.places[_ranges(low, equal)], np.repeat(np.arange(len(runs)), equal)
    order = np.argsort(at)
    at, run = at[order], run[order]
    # Tiles cover no more of an item than all its seeds that stand in the text.
    item = np.searchsorted(bench.starts, at, "right") - 1
    new = np.flatnonzero(np.diff(item, prepend=-1))
    most = np.add.reduceat(np.minimum(np.diff(at, append=at[-1] + SEED_WORDS), SEED_WORDS), new)
    for start, end, bound in zip(new, np.append(new[1:], len(at)), most):
        k = item[start]
        words = int(bench.starts[k + 1] - bench.starts[k])
        if bound >= coverage * words:
            marks, own = np.zeros(words, dtype=bool), run[start:end]
            tiled(_matches(at[start:end] - bench.starts[k], first[own], count[own], places), {}, marks)
            if marks.mean() >= coverage:
                yield int(k), int(marks.sum()), words


def _tile_batches(items, coverage: float) -> Callable:
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench: Items = items.value
        for batch in small_batches(batches, 1):
            words, rows = word_hashes(*text_bytes(batch.column(1)))
            runs = _running(words, SEED_WORDS)
            at = np.flatnonzero(bench.near[runs >> np.uint64(44)])
            at = at[np.searchsorted(bench.seeds, runs[at], "left") < np.searchsorted(bench.seeds, runs[at], "right")]
            doc = np.searchsorted(rows, at, "right") - 1
            inside = at + SEED_WORDS <= rows[doc + 1]
            at, doc = at[inside], doc[inside]
            found = []
            for i in np.unique(doc):
                own = at[slice(*np.searchsorted(doc, [i, i + 1]))]
                for k, covered, size in _covered(runs[own], own, bench, coverage):
                    found.append((batch.column(0)[int(i)].as_py(), bench.ids[k], covered, size, covered / size))
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in found], t) for c, t in enumerate(types)],
                                             names=[f.split()[0] for f in SCHEMA.split(", ")])
    return tile


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least the share ``coverage``.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id, item_id,
    ``matched_words``, ``item_words`` and ``coverage``. Letters A to Z match in either case.

    Items shorter than five words are too common to tell and match nothing, as do null and
    empty texts. Repeated documents and repeated items give repeated rows. The benchmark is
    read in blocks of bounded size, each compared with all documents, so it may be of any size.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spark, found, ids, texts, held = docs.sparkSession, None, [], [], 0

    def block() -> DataFrame:
        items = spark.sparkContext.broadcast(Items.of(ids, texts))
        pairs = docs.mapInArrow(_tile_batches(items, coverage), SCHEMA)
        return pairs if found is None else found.unionByName(pairs)

    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"].split())
        if held >= BLOCK_WORDS:
            found, ids, texts, held = block(), [], [], 0
    return block() if ids or found is None else found


def contaminated_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold half or more of a ``benchmark`` item, with the item."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
