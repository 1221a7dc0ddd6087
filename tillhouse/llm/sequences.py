"""Whole documents in as few token sequences as possible.

Only the number of pieces of each length matters for how well they fit, and there are no
more lengths than tokens in a sequence. So the tasks count lengths, the plan is made from
these counts alone, however large the corpus is, and the tasks then look up the place of
each piece.

The plan first applies the reduction of Martello and Toth: the longest piece left is put
together with one or two others wherever no other choice could be better, which loses
nothing. What no such rule settles is packed by best fit, longest pieces first.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tillhouse.llm.storage import keep, read_table
from tillhouse.llm.words import small_batches

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
# The id that ends each document.
END_ID = 1
# Tokenised words that a task remembers, and those that it tokenises in one call.
KNOWN_WORDS = 500_000
ENCODED_AT_ONCE = 10_000
# Where a mark follows a word without a space. An apostrophe may belong to the word.
MARK_AFTER_WORD = r"""([A-Za-z0-9])([!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~])"""

PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


# ---------------------------------------------------------------------------
# The plan: sets of lengths that go together
# ---------------------------------------------------------------------------


@dataclass
class Group:
    """``sequences`` sequences with the same content: pairs of a length and how many pieces of it."""

    sequences: int
    content: list[tuple[int, int]]


def _shortest(counts: np.ndarray, longer_than: int = 0) -> list[int]:
    """The three shortest pieces longer than ``longer_than``, or as many as there are."""
    sizes = np.flatnonzero(counts[longer_than + 1:])[:3] + longer_than + 1
    return np.repeat(sizes, np.minimum(counts[sizes], 3))[:3].tolist()


def _dominating(counts: np.ndarray, size: int, capacity: int) -> list[int] | None:
    """The companions that are at least as good as any others for a piece of ``size``, if there are such.

    ``counts`` holds the other pieces by length. Companions are as good as others if those
    could take their places wherever they go instead.
    """
    room, shortest = capacity - size, _shortest(counts)
    if not shortest or shortest[0] > room:
        return []
    fitting = np.flatnonzero(counts[:room + 1])
    longest = int(fitting[-1])
    if longest == room or sum(shortest[:2]) > room or len(shortest) == 1:
        return [longest]
    if len(shortest) == 3 and sum(shortest) <= room:
        return None
    # Two companions fit, but never three. The partner of each length is the longest that fits beside it.
    longest_up_to = np.zeros(room + 1, dtype=np.int64)
    longest_up_to[fitting] = fitting
    longest_up_to = np.maximum.accumulate(longest_up_to)
    partner = longest_up_to[room - fitting]
    alone = (partner == fitting) & (counts[fitting] == 1)
    partner[alone] = longest_up_to[partner[alone] - 1]
    best = int((fitting + partner)[partner > 0].max())
    if longest >= best:
        return [longest]
    second = int(partner[-1])
    if not second or longest + second < best:
        return None
    # With a piece no longer than ``second`` in it, another pair can take the places of these two.
    longer = _shortest(counts, second)
    return [longest, second] if len(longer) < 2 or sum(longer[:2]) > room else None


def dominant_sets(counts: np.ndarray, capacity: int) -> list[Group]:
    """Fix every set that dominates all others of its longest piece, and take its pieces out of ``counts``.

    ``counts`` has the number of pieces of each length. A choice stays right while pieces of
    its lengths are left, so equal pieces are settled at once.
    """
    groups, fixed = [], True
    while fixed:
        fixed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size]:
                counts[size] -= 1
                companions = _dominating(counts, size, capacity)
                counts[size] += 1
                if companions is None:
                    break
                content = sorted(Counter([size, *companions]).items(), reverse=True)
                n = min(int(counts[s]) // k for s, k in content)
                for s, k in content:
                    counts[s] -= n * k
                groups.append(Group(n, content))
                fixed = True
    return groups


def best_fit(counts: np.ndarray, capacity: int) -> list[Group]:
    """Pack the pieces in ``counts`` from long to short, each into the fullest sequence that still has room."""
    open_groups: list[list[Group]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms: list[int] = []  # those with groups, ascending

    def put(group: Group, room: int) -> None:
        if group.sequences:
            if not open_groups[room]:
                insort(rooms, room)
            open_groups[room].append(group)

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                group = open_groups[room].pop()
                if not open_groups[room]:
                    del rooms[at]
            else:
                room, group = capacity, Group(-(-left // (capacity // size)), [])
            each = room // size
            full = min(group.sequences, left // each)
            put(Group(full, [*group.content, (size, each)]), room - each * size)
            left -= full * each
            if full < group.sequences:
                if left:
                    put(Group(1, [*group.content, (size, left)]), room - left * size)
                put(Group(group.sequences - full - bool(left), group.content), room)
                left = 0
    return [group for by_room in open_groups for group in by_room]


class Places:
    """Where the n-th piece of each length goes.

    Its size depends on the number of different lengths, not on the number of pieces.
    """

    def __init__(self, groups: list[Group], capacity: int):
        taken, rows, first = np.zeros(capacity + 1, dtype=np.int64), [], 0
        for group in groups:
            offset = 0
            for size, each in group.content:
                rows.append((size, taken[size], group.sequences, first, offset))
                taken[size] += group.sequences * each
                offset += size * each
            first += group.sequences
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self.size, self.start, self.sequences, self.first, self.offset = table.T
        self.begin = np.searchsorted(self.size, np.arange(capacity + 2))

    def of(self, size: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and their numbers among those of the same length."""
        sequence, offset = np.zeros(len(size), dtype=np.int64), np.zeros(len(size), dtype=np.int64)
        order = np.argsort(size, kind="stable")
        sizes, begins = np.unique(size[order], return_index=True)
        for s, mine in zip(sizes.tolist(), np.split(order, begins[1:])):
            rows = slice(self.begin[s], self.begin[s + 1])
            at = np.searchsorted(self.start[rows], nth[mine], "right") - 1 + self.begin[s]
            turn, which = np.divmod(nth[mine] - self.start[at], self.sequences[at])
            sequence[mine] = self.first[at] + which
            offset[mine] = self.offset[at] + turn * s
        return sequence, offset


def plan_places(counts: np.ndarray, capacity: int) -> Places:
    """The places of all pieces, given the number of pieces of each length."""
    left = counts.copy()
    return Places(dominant_sets(left, capacity) + best_fit(left, capacity), capacity)


# ---------------------------------------------------------------------------
# Token ids
# ---------------------------------------------------------------------------


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True  # marks such as <|endoftext|> are ordinary text in a document
    return tokenizer


class WordTokens:
    """Token ids of texts, for vocabularies that ignore white space and part words from the marks after them.

    So texts can be cut there first. Each different word is then tokenised once and remembered.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = _tokenizer(vocabulary)
        self.known: dict[str, list[int]] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts in them (one more than texts)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, MARK_AFTER_WORD, r"\1 \2"))
        starts = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = [w for w in distinct if w not in self.known]
        fresh = {}
        for at in range(0, len(new), ENCODED_AT_ONCE):
            some = new[at:at + ENCODED_AT_ONCE]
            fresh |= zip(some, (e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)))
        by_word = [fresh[w] if w in fresh else self.known[w] for w in distinct]
        self.known |= {w: ids for w, ids in fresh.items() if len(w) <= 64}
        size = np.array([len(ids) for ids in by_word], dtype=np.int64)
        pool = np.fromiter(chain.from_iterable(by_word), dtype=np.uint32, count=int(size.sum()))
        codes = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[codes])])
        shift = (np.cumsum(size) - size)[codes] - ends[:-1]
        return pool[np.repeat(shift, size[codes]) + np.arange(ends[-1])], ends[starts - starts[0]]


def _piece_batches(vocabulary, capacity: int, end_id: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = WordTokens(vocabulary.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)  # pieces of each length so far
        for batch in small_batches(batches, 1):
            ids, starts = tokens.ids(batch.column(1))
            rows = []
            for doc_id, start, end in zip(batch.column(0).to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                document = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
                for piece, at in enumerate(range(0, len(document), capacity)):
                    data = document[at:at + capacity]
                    rows.append((doc_id, piece, at, len(data), data.tobytes(), part, int(seen[len(data)])))
                    seen[len(data)] += 1
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=[f.split()[0] for f in PIECES.split(", ")])
    return cut


# ---------------------------------------------------------------------------
# The operator
# ---------------------------------------------------------------------------


def pack_whole_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                         end_id: int = END_ID) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into as few sequences of ``capacity`` ids as it can.

    ``vocabulary`` is the path of a tokenizers file on the driver that treats text as
    :class:`WordTokens` says; by default the word vocabulary in the folder that TOKENIZER_DIR names.
    A document is its ids and ``end_id``; only longer ones than a sequence are cut, into full
    sequences and a rest. Returns one row for each piece:

    * ``doc_id``, ``piece`` (from 0) and ``start``, the document's ids before the piece
    * ``ids``: little-endian unsigned integers of four bytes; ``length``: how many
    * ``sequence_id`` and ``offset``: its place; the pieces of a sequence leave no gaps

    Null and empty texts are documents of ``end_id`` alone. Repeated rows and rows without a
    doc_id are packed each for itself. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        words = spark.sparkContext.broadcast(file.read())
    pieces = keep(docs.select("doc_id", "text").mapInArrow(_piece_batches(words, capacity, end_id), PIECES), "pieces")
    # Pieces are numbered by length without sorting them: those of earlier tasks come first.
    counts = keep(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = keep(counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "pieces-before")
    by_length = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        by_length[length] = n
    places = spark.sparkContext.broadcast(plan_places(by_length, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.of(length.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth"))) \
        .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def packed_documents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of all ``documents``, with a checksum of its token ids."""
    return pack_whole_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
