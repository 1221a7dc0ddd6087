"""Personal data in texts: known patterns, and numbers and addresses that a tagger recognises.

The tagger is a linear-chain conditional random field over features of word shapes. It is
trained from a small table of labelled lines and decoded by the Viterbi algorithm for all
chains of a batch at once. Only words with a digit or an at sign can be tagged; all others
are fixed as outside, so the chain falls apart into the short runs between them and is
decoded exactly on those runs.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.spans import apart_from, digest, joined
from tillhouse.llm.storage import read_table
from tillhouse.llm.words import small_batches

KINDS = ("email", "ip", "card", "phone", "id")
TAGS = ("O", *(f"{place}-{kind}" for kind in KINDS for place in "BI"))

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"[\x20\x09-\x0D]")
# What separators leave of a word. Large numbers keep their commas and area codes their brackets.
_VALUE = re.compile(r"""(?:(?<![0-9.-])[0-9]{1,3}(?:,[0-9]{3})++(?![0-9-])|\([0-9]{1,5}\)|[^\x20\x09-\x0D,;|"'<>\[\]{}()])++""")
_NAME = re.compile(r"[^\W\d_]+")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, searched from each at sign, so that long texts without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the known patterns, by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def labelled_lines(n: int = 600) -> list[tuple[list[str], list[str]]]:
    """The training table: words with their tags, filled in by rule from patterns; the same ones in every run.

    In the patterns 9 stands for any digit and a for any letter. All numbers and names are made up.
    """
    # kind, words before it, its form
    patterns = [
        ("phone", "call", "(999) 999-9999"), ("phone", "phone", "999-999-9999"), ("phone", "at", "999.999.9999"),
        ("phone", "tel", "+99 999 9999999"), ("phone", "mobile", "+9 (999) 999-9999"), ("phone", "fax", "0999 9999999"),
        ("email", "mail", "aaaaa@aaaaaa.aaa"), ("email", "to", "aaaa.aaaa99@aaa.aa"), ("email", "write", "aaaaaa@aaaaaa"),
        ("ip", "from", "999.99.99.999"), ("ip", "host", "99.99.9.9"), ("ip", "server", "999.999.9.99:9999"),
        ("card", "card", "9999 9999 9999 9999"), ("card", "visa", "9999-9999-9999-9999"), ("card", "paid", "9999999999999999"),
        ("id", "ssn", "999-99-9999"), ("id", "social", "999-99-9999"), ("id", "iban", "aa99 9999 9999 9999 9999 99"),
        ("id", "passport", "a99999999"), (None, "in", "9999"), (None, "the", "99"), (None, "version", "9.9.9"),
        (None, "on", "9999-99-99"), (None, "on", "99/99/9999"), (None, "at", "99:99"), (None, "page", "999"),
        (None, "for", "$99.99"), (None, "about", "99%"), (None, "order", "999999"), (None, "commit", "9a99aa9a999a9a99aaa9"),
        (None, "section", "9.9"), (None, "of", "9,999,999"), (None, "years", "9999-9999"), (None, "a", "a9"),
        (None, "key", "aa99a999a9aa9999"), (None, "follow", "@aaaaaa"), (None, "total", "99 999"), (None, "score", "99-99"),
        (None, "the", "9. 99 9999"), (None, "copyright", "(a) 9999"),
    ]
    draw, others = random.Random(3), ("and", "the", "of", "is", "was", "with", "a", "to", "please", "number")
    table = []
    for i in range(n):
        kind, before, form = patterns[i % len(patterns)]
        value = "".join(draw.choice("0123456789") if c == "9" else draw.choice("abcdefghijklmnoprstuvw") if c == "a" else c
                        for c in form).split()
        lead = [before] if draw.random() < 0.6 else [draw.choice(others)]
        tags = ["O"] * len(value) if kind is None else [f"{'I' if j else 'B'}-{kind}" for j in range(len(value))]
        end = draw.choice(("", "", ".", ","))
        table.append(([*lead, *value[:-1], value[-1] + end, draw.choice(others)], ["O", *tags, "O"]))
    return table


def _shape(word: str) -> str:
    word = re.sub(r"[^\W\d_]", "a", word.strip(".,;:!?\"'"))
    return re.sub(r"[0-9]", "9", word)


def features(words: list[str], i: int) -> list[str]:
    """What the tagger sees of a word: its shape, and those of its neighbours."""
    shape = _shape(words[i])
    short = re.sub(r"(.)\1+", r"\1", shape)
    before = words[i - 1].lower().strip(".,;:!?\"'") if i else ""
    return ["bias", f"shape={shape}", f"short={short}", f"before={before}",
            f"shape-before={_shape(words[i - 1]) if i else ''}", f"shape-after={_shape(words[i + 1]) if i + 1 < len(words) else ''}"]


def _allowed(word: str) -> bool:
    return _MARK.search(word) is not None


class Tagger:
    """A conditional random field over runs of words that may be tagged."""

    def __init__(self, names: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.names, self.emit, self.move = names, emit, move

    def scores(self, runs: list[list[list[str]]], length: int) -> np.ndarray:
        """Tag scores of runs of one length, from the features of their words."""
        out = np.zeros((len(runs), length, len(TAGS)))
        for r, run in enumerate(runs):
            for i, seen in enumerate(run):
                out[r, i] = self.emit[[self.names[f] for f in seen if f in self.names]].sum(axis=0)
        return out

    def decode(self, runs: list[list[list[str]]]) -> list[list[str]]:
        """The best tags of each run (Viterbi), all runs of a length at once."""
        found: list[list[str]] = [[] for _ in runs]
        by_length: dict[int, list[int]] = {}
        for r, run in enumerate(runs):
            by_length.setdefault(len(run), []).append(r)
        for length, members in by_length.items():
            score = self.scores([runs[r] for r in members], length)
            best, back = score[:, 0] + self.move[0], []
            for i in range(1, length):
                step = best[:, :, None] + self.move[None]
                back.append(step.argmax(axis=1))
                best = step.max(axis=1) + score[:, i]
            at = (best + self.move[:, 0]).argmax(axis=1)  # the word after a run is outside
            path = [at]
            for pointer in reversed(back):
                at = pointer[np.arange(len(members)), at]
                path.append(at)
            for r, tags in zip(members, np.stack(path[::-1], axis=1)):
                found[r] = [TAGS[t] for t in tags]
        return found


def _forbidden() -> np.ndarray:
    """Moves into the inside of a finding from anywhere but the same kind."""
    return np.array([[-30.0 if b[0] == "I" and a[1:] != b[1:] else 0.0 for b in TAGS] for a in TAGS])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@lru_cache(maxsize=1)
def fit_tagger(steps: int = 150, penalty: float = 0.003) -> Tagger:
    """Fit the field on the labelled lines by gradient steps on the penalised log-likelihood."""
    runs, tags = [], []
    for words, labels in labelled_lines():
        inside = [i for i, w in enumerate(words) if _allowed(w) or labels[i] != "O"]
        for part in np.split(inside, np.flatnonzero(np.diff(inside) != 1) + 1):
            runs.append([features(words, i) for i in part])
            tags.append([TAGS.index(labels[i]) for i in part])
    names = {f: k for k, f in enumerate(sorted({f for run in runs for seen in run for f in seen}))}
    model = Tagger(names, np.zeros((len(names), len(TAGS))), _forbidden())
    groups = []
    for length in sorted({len(run) for run in runs}):
        members = [r for r, run in enumerate(runs) if len(run) == length]
        used = np.array([[[names[f] for f in seen] for seen in runs[r]] for r in members])
        groups.append((used, np.array([tags[r] for r in members])))
    means, squares = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        emit_slope, move_slope = -penalty * model.emit * len(runs), -penalty * (model.move - _forbidden()) * len(runs)
        for used, truth in groups:
            score, (n, length) = model.emit[used].sum(axis=2), truth.shape
            ahead, behind = [score[:, 0] + model.move[0]], [np.tile(model.move[:, 0], (n, 1))]
            for i in range(1, length):
                ahead.append(_log_sum(ahead[-1][:, :, None] + model.move[None], 1) + score[:, i])
                behind.append(_log_sum(model.move[None] + (score[:, length - i] + behind[-1])[:, None, :], 2))
            behind.reverse()
            total = _log_sum(ahead[-1] + model.move[:, 0], 1)
            for i in range(length):
                off = np.eye(len(TAGS))[truth[:, i]] - np.exp(ahead[i] + behind[i] - total[:, None])
                np.add.at(emit_slope, used[:, i], off[:, None, :])
                if i:
                    pair = ahead[i - 1][:, :, None] + model.move[None] + (score[:, i] + behind[i])[:, None, :]
                    move_slope -= np.exp(pair - total[:, None, None]).sum(axis=0)
                    np.add.at(move_slope, (truth[:, i - 1], truth[:, i]), 1.0)
        for k, (weights, slope) in enumerate(((model.emit, emit_slope), (model.move, move_slope))):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
            weights += 0.1 * (means[k] / (1 - 0.9 ** step)) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def _values(text: str, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Values that hold a digit or an at sign: words, cut at separators and at the sorted ``known`` spans."""
    done, k = 0, 0
    mark = _MARK.search(text)
    while mark:
        start = mark.start()
        while start > done and not _SPACE.match(text, start - 1):
            start -= 1
        space = _SPACE.search(text, mark.end())
        end = space.start() if space else len(text)
        at = start
        while at < end:
            while k < len(known) and known[k][1] <= at:
                k += 1
            stop = min(end, max(at, known[k][0])) if k < len(known) else end
            for m in _VALUE.finditer(text, at, stop):
                if _MARK.search(text, *m.span()):
                    yield m.span()
            at = known[k][1] if stop < end else end
        done = end
        mark = _MARK.search(text, end)


def _runs(text: str, known: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Runs of values with nothing but spaces and punctuation between them."""
    run: list[tuple[int, int]] = []
    for start, end in _values(text, known):
        if run:
            between = text[run[-1][1]:start]
            if between.strip(" \t\n\v\f\r,;\"'") or not _SPACE.search(between):
                yield run
                run = []
        run.append((start, end))
    if run:
        yield run


def _neighbour(text: str, at: int, step: int) -> str:
    """The word that ends before ``at`` or begins after it."""
    width, piece = 60, ""
    while True:  # as far as needed to hold the whole word
        piece = text[max(0, at - width):at] if step < 0 else text[at:at + width]
        word = piece.strip()
        if len(piece) < width or (word and _SPACE.search(piece.rstrip() if step < 0 else piece.lstrip())):
            break
        width *= 4
    if piece and not _SPACE.match(piece[-1] if step < 0 else piece[0]):
        words = _NAME.findall(piece)  # a separator: the name of a field may stand behind it
    else:
        words = piece.split()
    return (words[-1] if step < 0 else words[0]) if words else ""


def _scan_batches(model) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger: Tagger = model.value
        for batch in small_batches(batches, 1):
            texts = [text.as_py() or "" for text in batch.column(1)]
            patterns = [pattern_spans(text) for text in texts]
            places, seen = [], []
            for k, text in enumerate(texts):
                for run in _runs(text, sorted((start, end) for _, start, end in patterns[k])):
                    words = [_neighbour(text, run[0][0], -1), *(text[a:b] for a, b in run), _neighbour(text, run[-1][1], 1)]
                    places.append((k, run))
                    seen.append([features(words, i) for i in range(1, len(words) - 1)])
            more: dict[int, list] = {}
            for (k, run), tags in zip(places, tagger.decode(seen)):
                for (start, end), tag in zip(run, tags):
                    end -= len(texts[k][start:end]) - len(texts[k][start:end].rstrip(".,;:!?\"')"))
                    if tag[0] == "B":
                        more.setdefault(k, []).append((tag[2:], start, end))
                    elif tag[0] == "I" and k in more:
                        more[k][-1] = (tag[2:], more[k][-1][1], end)
            rows: list[list] = [[] for _ in range(6)]
            for k, base in enumerate(patterns):
                spans = sorted(base + apart_from(base, more.get(k, [])), key=lambda s: (KINDS.index(s[0]), s[1]))
                counts = (sum(s[0] == kind for s in base) for kind in KINDS[:4])
                for column, value in zip(rows, (*counts, digest(base), joined(spans))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in rows[:4]), *(pa.array(c, pa.string()) for c in rows[4:])],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
    return scan


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in the whole texts of ``docs`` (doc_id, text), one row per document.

    Kinds are ``email``, ``ip``, ``card`` (payment cards), ``phone`` and ``id`` (numbers of
    persons and accounts, from the tagger alone). Returns ``doc_id``, how often the patterns of
    the first four match, ``base_sha256`` (digest of their places) and ``spans``: kind:start:end
    of all findings in code points, end exclusive, by kind. What the tagger finds is added
    where it overlaps no pattern. It sees each value by itself, also where only commas, quotes or
    brackets part them.

    Null texts count as empty. Repeated rows stay repeated. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_tagger())
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _scan_batches(model), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                              "base_sha256 string, spans string")


def personal_data_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every whole text of ``documents``."""
    return find_personal_data(read_table(spark, source_dir, "documents"))
