"""Secrets in texts: known patterns, and strings that look drawn at random.

Two Markov models of characters are trained on labelled samples: random strings, and
ordinary identifiers made from the words of all texts. A long run of identifier characters, or a long stretch of it, counts
as a secret when the first model explains it far better than the second, by the
log-likelihood ratio. So a key is found at the end of a long path as well.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillhouse.llm.spans import digest, joined
from tillhouse.llm.storage import read_table
from tillhouse.llm.words import small_batches

KINDS = ("assign", "access", "hex", "random")
# Weight of the words of all texts against the smoothing of the model of ordinary identifiers, in character pairs.
PAIRS = 500_000
# Log-likelihood ratio from which a run is a secret: odds of a million to one against chance.
RATIO = 14.0
SHORTEST_RUN = 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST_RUN)
_LETTERS_BEFORE = re.compile(r"[A-Za-z0-9]*+")
_LETTERS_AFTER = re.compile(r"[A-Za-z0-9]*+=*+")
# Letters and digits as they are, everything else 0.
_WORD_CODES = np.array([i if i < 128 and chr(i).isalnum() else 0 for i in range(256)], dtype=np.uint8)

# Alphabets that keys and tokens are commonly drawn from.
_ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the known patterns, by start and then by kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def random_samples(n: int = 3000) -> list[str]:
    """Random strings of the lengths and alphabets of common keys; the same ones in every run."""
    draw = random.Random(7)
    return ["".join(draw.choices(draw.choice(_ALPHABETS), k=draw.randrange(20, 65))) for _ in range(n)]


def letter_pairs(texts: pa.Array) -> np.ndarray:
    """How often each character follows each other in the words of texts, with 0 for both ends of a word.

    Words are runs of letters and digits that begin with a letter. Those long enough to be judged
    themselves do not count.
    """
    text = "\0".join(["", *pc.fill_null(texts, "").to_pylist(), ""]).encode()
    codes = _WORD_CODES[np.frombuffer(text, dtype=np.uint8)]
    inside = codes > 0
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    other = (ends - starts < 2) | (ends - starts >= SHORTEST_RUN) | (codes[starts] < ord("A"))
    change = np.zeros(len(codes) + 1, dtype=np.int8)
    change[starts[other]], change[ends[other]] = 1, -1
    codes[np.cumsum(change[:-1], dtype=np.int8) > 0] = 0
    return np.bincount(codes[:-1].astype(np.int16) * 128 + codes[1:], minlength=128 * 128)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(128 * 128, dtype=np.int64)
    for batch in small_batches(batches, 0):
        counts += letter_pairs(batch.column(0))
    pairs = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(counts[pairs])], names=["pair", "n"])


def identifier_pairs(pairs: np.ndarray) -> np.ndarray:
    """Character pairs of identifiers as people write them from words: alone, joined, numbered, in capitals.

    ``pairs`` comes from ``letter_pairs``. Large counts are scaled down to PAIRS, so that a pair
    never seen weighs the same whatever the number of texts.
    """
    pairs = pairs.reshape(128, 128).astype(float)
    pairs[0, 0] = 0
    pairs *= min(1.0, PAIRS / max(1.0, pairs.sum()))
    first, last, words = pairs[0].copy(), pairs[:, 0].copy(), pairs[0].sum()
    upper, lower, digits = slice(65, 91), slice(97, 123), slice(48, 58)
    out = pairs.copy()
    for joint in map(ord, "_-/"):
        out[:, joint] += 0.06 * last
        out[joint] += 0.06 * first
        out[joint, digits] += 0.002 * words
        out[digits, joint] += 0.001 * words
        out[joint, joint] += 0.2 * words
    capital = np.zeros(128)
    capital[upper] = first[upper] + first[lower]
    out += 0.12 * np.outer(last, capital) / max(1.0, words)
    out[:, digits] += 0.003 * last[:, None]
    out[digits, digits] += 0.002 * words
    out[upper, upper] += 0.02 * pairs[lower, lower]
    out[ord("="), ord("=")] += 0.2 * words
    for a, b in zip("1234567890", "2345678901"):
        out[ord(a), ord(b)] += 0.03 * words
    return out


def string_pairs(samples: list[str]) -> np.ndarray:
    """How often each character follows each other in sample strings."""
    text = np.frombuffer("\0".join(samples).encode("ascii"), dtype=np.uint8).astype(np.int64)
    return np.bincount(text[:-1] * 128 + text[1:], minlength=128 * 128).reshape(128, 128)


def _transitions(pairs: np.ndarray) -> np.ndarray:
    """Log probabilities of each character after each other, smoothed."""
    counts = pairs + 0.05
    counts[:, 0] = 0.05
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def fit_ratio(randoms: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """How much each pair of characters speaks for a random string, as a table of log ratios."""
    return _transitions(randoms) - _transitions(ordinary)


def _random_stretches(run: str, ratio: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of a run that look random: all of it, or else the strongest one and those beside it."""
    codes = np.frombuffer(run.encode(), dtype=np.uint8)
    sums = np.concatenate(([0.0], np.cumsum(ratio[codes[:-1], codes[1:]])))
    found, rest = [], [(0, len(run))]
    while rest:
        low, high = rest.pop()
        if high - low < SHORTEST_RUN:
            continue
        part = sums[low:high]
        if part[-1] - part[0] >= RATIO:
            found.append((low, high))
            continue
        least = np.minimum.accumulate(part[:len(part) - SHORTEST_RUN + 1])
        gain = part[SHORTEST_RUN - 1:] - least
        end = int(gain.argmax())
        if gain[end] >= RATIO:
            start = low + int(part[:end + 1].argmin())
            end += low + SHORTEST_RUN
            # A key may begin or end with letters that look ordinary.
            start -= _LETTERS_BEFORE.match(run[low:start][::-1]).end()
            end = _LETTERS_AFTER.match(run, end, high).end()
            found.append((start, end))
            rest += [(low, start), (end, high)]
    return sorted(found)


def random_spans(text: str, ratio: np.ndarray, known: list[tuple[str, int, int]] = ()) -> list[tuple[str, int, int]]:
    """Runs, and stretches of runs, that look random under the fitted models, outside the ``known`` spans."""
    found, at = [], 0
    for start, end in [*sorted((start, end) for _, start, end in known), (len(text), len(text))]:
        for m in _RUN.finditer(text, at, max(at, start)):
            found += [("random", m.start() + a, m.start() + b) for a, b in _random_stretches(m[0], ratio)]
        at = max(at, end)
    return found


def _scan_batches(ratio) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ratio.value
        for batch in small_batches(batches, 1):
            rows: list[list] = [[] for _ in range(5)]
            for text in batch.column(1):
                text = text.as_py() or ""
                base = pattern_spans(text)
                spans = sorted(base + random_spans(text, table, base),
                               key=lambda s: (s[1], KINDS.index(s[0])))
                counts = (sum(s[0] == kind for s in base) for kind in KINDS[:3])
                for column, value in zip(rows, (*counts, digest(base), joined(spans))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in rows[:3]), *(pa.array(c, pa.string()) for c in rows[3:])],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return scan


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in the whole texts of ``docs`` (doc_id, text), one row per document.

    Kinds are ``assign`` (a value given to a password, secret, token or key), ``access``
    (access key ids), ``hex`` (24 or more hexadecimal digits) and ``random`` (other stretches
    of 20 or more identifier characters that look random). Returns ``doc_id``, the number of each
    of the first three, ``base_sha256`` (digest of their places) and ``spans``: kind:start:end
    of all findings in code points, end exclusive, by start.

    Null texts count as empty. Repeated rows stay repeated. Other columns are ignored. All
    texts are read twice: once to count which characters follow one another in their words.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = np.zeros(128 * 128, dtype=np.int64)
    for pair, n in docs.select("text").mapInArrow(_count_batches, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    ratio = docs.sparkSession.sparkContext.broadcast(fit_ratio(string_pairs(random_samples()), identifier_pairs(pairs)))
    return docs.mapInArrow(_scan_batches(ratio), "doc_id long, n_assign long, n_access long, n_hex long, "
                                                 "base_sha256 string, spans string")


def secrets_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``."""
    return find_secrets(read_table(spark, source_dir, "documents"))
