import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.sequences import (
    END_ID, VOCABULARY, WordTokens, best_fit, dominant_sets, pack_whole_documents, packed_documents_query, plan_places,
)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=1)
def plain_tokenizer():
    tokenizer = Tokenizer.from_file(vocabulary())
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(texts):
    return [e.ids for e in plain_tokenizer().encode_batch(texts, add_special_tokens=False)]


def counts_of(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1).astype(np.int64)


def fewest(sizes, capacity):
    """The least number of sequences, by trying every set for the longest piece."""
    @lru_cache(maxsize=None)
    def solve(left):
        if not left:
            return 0
        best = len(left)

        def extend(rest, room, start):
            nonlocal best
            best = min(best, 1 + solve(rest))
            for i in range(start, len(rest)):
                if rest[i] <= room and (i == start or rest[i] != rest[i - 1]):
                    extend(rest[:i] + rest[i + 1:], room - rest[i], i)
        extend(left[1:], capacity - left[0], 0)
        return best
    return solve(tuple(sorted(sizes, reverse=True)))


def test_fixed_sets_never_cost_a_sequence():
    rng, fixed = random.Random(3), 0
    for _ in range(400):
        capacity = rng.choice([12, 20, 31])
        sizes = [rng.randrange(rng.choice([1, 3, 5]), capacity + 1) for _ in range(rng.randrange(0, 10))]
        left = counts_of(sizes, capacity)
        groups = dominant_sets(left, capacity)
        packed = sum(g.sequences for g in groups)
        fixed += packed
        rest = [s for s in range(capacity + 1) for _ in range(left[s])]
        assert sorted([s for g in groups for s, k in g.content for _ in range(k * g.sequences)] + rest) == sorted(sizes)
        assert all(sum(s * k for s, k in g.content) <= capacity for g in groups)
        assert packed + fewest(rest, capacity) == fewest(sizes, capacity)
    assert fixed > 500


def test_counts_are_packed_as_single_pieces_would_be():
    rng = random.Random(5)
    for _ in range(200):
        capacity = rng.choice([10, 50])
        sizes = [rng.randrange(1, rng.choice([6, capacity]) + 1) for _ in range(rng.randrange(0, 120))]
        rooms = []
        for size in sorted(sizes, reverse=True):
            best = min((k for k, room in enumerate(rooms) if room >= size), key=lambda k: rooms[k], default=None)
            if best is None:
                rooms.append(capacity - size)
            else:
                rooms[best] -= size
        groups = best_fit(counts_of(sizes, capacity), capacity)
        found = [capacity - sum(s * k for s, k in g.content) for g in groups for _ in range(g.sequences)]
        assert sorted(found) == sorted(rooms)


def test_each_piece_has_a_place_of_its_own():
    rng = random.Random(8)
    sizes = np.array([rng.randrange(1, 65) for _ in range(3000)] + [64] * 500)
    places = plan_places(counts_of(sizes, 64), 64)
    nth = np.zeros(len(sizes), dtype=np.int64)
    for size in set(sizes.tolist()):
        nth[sizes == size] = np.arange((sizes == size).sum())
    sequence, offset = places.of(sizes, nth)
    content = defaultdict(list)
    for s, o, size in zip(sequence.tolist(), offset.tolist(), sizes.tolist()):
        content[s].append((o, size))
    for rows in content.values():
        at = 0
        for o, size in sorted(rows):
            assert o == at
            at += size
        assert at <= 64
    assert len(content) <= 1.01 * sizes.sum() / 64


def test_words_give_the_ids_of_whole_texts():
    rng = random.Random(1)
    bits = [" ", "\n", "\t", "\x0b", "\x1c", "　", " ", "don't", "'s", "' s", "Σας", "ΣΑΣ", "é", "́", "été", "İ",
            "12", "3", "a.", "b's.", "K", "=\u0338", "x=", ".'s", "_", "<|endoftext|>", "🙂", "ab", "AB", "...", "‍", "ﬁ"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(0, 30))) for _ in range(3000)] + ["", "x" * 70_000]
    with open(vocabulary(), encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    for part in (pa.array(texts), pa.array(texts)[1000:2000], pa.array([*texts, None])[2000:-1]):  # batches come as slices
        ids, starts = tokens.ids(part)
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == plain_ids(part.to_pylist())


def test_documents_are_packed_whole(docs_of):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["alpha", "Straße", "42", "don't"]) for _ in range(rng.randrange(0, 60)))) for i in range(300)]
    rows += [(500, None), (501, ""), (502, "long text " * 300), (503, "same"), (503, "same"), (None, "no id")]
    packed = pack_whole_documents(docs_of(rows), capacity=64).collect()
    content, documents = defaultdict(list), defaultdict(list)
    for row in packed:
        assert len(row["ids"]) == 4 * row["length"] and 0 < row["length"] <= 64
        content[row["sequence_id"]].append((row["offset"], row["length"]))
        documents[row["doc_id"]].append((row["piece"], row["start"], np.frombuffer(row["ids"], dtype="<u4").tolist()))
    for pieces in content.values():
        assert [o for o, _ in sorted(pieces)] == [0, *np.cumsum([n for _, n in sorted(pieces)])[:-1]]
        assert sum(n for _, n in pieces) <= 64
    assert len(content) <= 1.02 * sum(r["length"] for r in packed) / 64
    assert sorted(documents.pop(503)) == [(0, 0, plain_ids(["same"])[0] + [END_ID])] * 2
    for doc_id, text in rows:
        if doc_id != 503:
            ids = plain_ids([text or ""])[0] + [END_ID]
            assert sorted(documents[doc_id]) == [(k, at, ids[at:at + 64]) for k, at in enumerate(range(0, len(ids), 64))]


def test_no_documents(docs_of):
    assert pack_whole_documents(docs_of([])).collect() == []


def test_checksums_of_all_documents(spark, smallest):
    texts = dict(spark.read.parquet(f"{smallest}/documents.parquet").select("doc_id", "text").collect())
    rows = packed_documents_query(spark, smallest).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    ids = dict(zip(texts, plain_ids([t or "" for t in texts.values()])))
    for r in rows:
        data = np.array((ids[r["doc_id"]] + [END_ID])[r["start"]:r["start"] + r["length"]], dtype="<u4")
        assert r["start"] == 4096 * r["piece"] and r["ids_crc32"] == zlib.crc32(data.tobytes())
