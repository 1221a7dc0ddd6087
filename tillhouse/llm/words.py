"""Splitting and hashing the words of whole Arrow text columns with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Letters A to Z are lowered before hashing; all other
bytes count as they are. Hashes depend on the bytes alone, so they agree between
tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes worked on at once: the temporary arrays then stay in the processor's cache.
BLOCK_BYTES = 1 << 16
# Texts that an operator turns into arrays at once.
BATCH_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_lowered = np.arange(256, dtype=np.uint64)
_lowered[ord("A"):ord("Z") + 1] += np.uint64(32)
_BYTE_VALUE = mix(_lowered + np.uint64(1))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_ODD, 2 * BLOCK_BYTES)
_INVERSE = _powers(_ODD_INVERSE, 2 * BLOCK_BYTES)


def small_batches(batches: Iterator[pa.RecordBatch], text: int, most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose texts (column ``text``) take about ``most_bytes``, without copying.

    The arrays made from a batch are several times as large as its texts, so this bounds the
    memory of a task. A single longer text is a slice of its own.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(size) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset where each row starts (one more than rows).

    Null texts count as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the index of its first word (one more than rows)."""
    hashes, starts, at, total = [], [], 0, len(data)
    while at < total:
        end = min(at + BLOCK_BYTES, total)
        while end < total and not _SPACE[data[end]]:  # a block ends where a word ends
            step = np.flatnonzero(_SPACE[data[end:end + 4096]])
            end = end + int(step[0]) if len(step) else min(end + 4096, total)
        block = data[at:end]
        word = np.zeros(len(block) + 2, dtype=bool)
        word[1:-1] = ~_SPACE[block]
        inner = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        first = word[1:-1] & ~word[:-2]
        first[inner] = word[1:-1][inner]  # rows follow one another without a space
        last = word[1:-1] & ~word[2:]
        last[inner - 1] = word[1:-1][inner - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        power, inverse = _POWER, _INVERSE
        if len(block) > len(power):  # one word longer than a block
            power, inverse = _powers(_ODD, len(block)), _powers(_ODD_INVERSE, len(block))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[block] * power[:len(block)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets, "left")


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row the hashes of its runs of ``width`` words, in order, repeats included.

    A row with fewer words gives its whole sequence as one shingle; a row without
    words gives none.
    """
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for j in range(width):
        runs *= _ODD
        runs += words[j:j + len(runs)]
    runs = mix(runs)
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - start >= width:
            yield runs[start:end - width + 1]
        elif end > start:
            value = np.array([end - start], dtype=np.uint64)
            for word in words[start:end]:
                value = value * _ODD + word
            yield mix(value)
        else:
            yield np.zeros(0, dtype=np.uint64)
