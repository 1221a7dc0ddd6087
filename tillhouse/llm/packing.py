"""Token ids of whole texts, packed into rows of fixed length for training.

Documents are tokenised in their tasks and packed there, window by window, by best fit
decreasing: pieces go from long to short into the open row with the least room that
still holds them, found by a search tree over room. Nothing is shuffled. A document
longer than a row is cut into full rows and a remainder, so its ids can be put together
again without loss.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.storage import read_table

# How the vocabulary splits text before merging: endings, words, numbers, marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ROW_TOKENS = 2048
# Tokens gathered before they are packed: bounds the memory of a task, whatever it reads.
WINDOW_TOKENS = 4_000_000
# White space without end makes the split pattern run out of stack, so runs from this length on are cut out first.
LONG_SPACE = 100_000

_SPACE = r"[^\S\x1c-\x1f]"
_LONG_SPACE = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{LONG_SPACE},}}")

SCHEMA = ("ids binary, n_tokens int, segment_ends array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_offsets array<long>")


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer whose ranks file has this content."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_ids(ranks: bytes, text: str) -> list[int]:
    """The ids of a text of any length and content.

    A long run of white space is one piece of the split, but for its last character where a
    word follows, so encoding it by itself changes nothing.
    """
    tokenizer, ids, done = encoding(ranks), [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
        end = run.end() - (run.end() < len(text))
        ids += tokenizer.encode_ordinary(text[done:run.start()])
        ids += encoding(ranks, r"(?s).+").encode_ordinary(text[run.start():end])
        done = end
    return ids + tokenizer.encode_ordinary(text[done:])


class RoomTree:
    """Open rows by the room left in them, with a search for the least room that suffices."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        at = room + self.leaves
        while at and not self.filled[at]:
            self.filled[at] = 1
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) for the fullest row with room for ``size``, or None."""
        at = size + self.leaves
        while not self.filled[at]:
            while at & 1:  # the right child: go up until there is something to the right
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.filled[2 * at])
        room = at - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.filled[at] = 0
            at >>= 1
            while at and not (self.filled[2 * at] or self.filled[2 * at + 1]):
                self.filled[at] = 0
                at >>= 1
        return room, row


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each row; no row holds more than ``capacity``."""
    tree, rows = RoomTree(capacity), []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[i])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(i)
        if room > sizes[i]:
            tree.add(room - sizes[i], row)
    return rows


def _packed(pieces: list[tuple], capacity: int, filler: int) -> pa.RecordBatch:
    """One output row for each packed row of ``pieces`` (doc_id, offset in the document, ids)."""
    columns: list[list] = [[] for _ in range(6)]
    for row in best_fit_decreasing([len(p[2]) for p in pieces], capacity):
        ids = np.full(capacity, filler, dtype="<u4" if filler > 0xFFFF else "<u2")
        ends = np.cumsum([len(pieces[i][2]) for i in row])
        ids[:ends[-1]] = np.concatenate([pieces[i][2] for i in row])
        for column, value in zip(columns, (ids.tobytes(), ends[-1], ends, np.concatenate([[0], ends[:-1]]),
                                           [pieces[i][0] for i in row], [pieces[i][1] for i in row])):
            column.append(value)
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    types = (pa.binary(), pa.int32(), ints, ints, longs, longs)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=[f.split()[0] for f in SCHEMA.split(", ")])


def _pack_batches(ranks, capacity: int, window: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks.value)
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.asarray(token_ids(ranks.value, text.as_py() or ""), dtype=np.uint32)
                for offset in range(0, len(ids), capacity):
                    pieces.append((doc_id, offset, ids[offset:offset + capacity]))
                held += len(ids)
                if held >= window:
                    yield _packed(pieces, capacity, tokenizer.n_vocab)
                    pieces, held = [], 0
        if pieces:
            yield _packed(pieces, capacity, tokenizer.n_vocab)
    return pack


def pack_tokens(docs: DataFrame, vocabulary: str | None = None, capacity: int = ROW_TOKENS,
                window: int = WINDOW_TOKENS) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text) in rows of ``capacity`` ids.

    ``vocabulary`` is the path of a ranks file on the driver; by default the multilingual
    one in the folder that TOKENIZER_DIR names. Each row has

    * ``ids``: little-endian unsigned integers, of two bytes where the vocabulary allows
      it, else four; the id after the last of the vocabulary fills the row up
    * ``n_tokens``: how many of them are text
    * ``segment_ends``: cumulative lengths of the pieces
    * ``position_resets``: where positions start again from 0
    * ``doc_ids`` and ``doc_offsets``: the document of each piece, and the piece's first
      token in it

    Null and empty texts have no tokens and appear in no row. Repeated rows are packed
    each for itself. Other columns are ignored.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(_pack_batches(ranks, capacity, window), SCHEMA)


def packed_tokens_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packed token rows of all ``documents``."""
    return pack_tokens(read_table(spark, source_dir, "documents"))
