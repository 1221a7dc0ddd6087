import os
import random
from collections import defaultdict

import numpy as np

from tillhouse.llm import packing
from tillhouse.llm.packing import VOCABULARY, best_fit_decreasing, encoding, pack_tokens, token_ids


def test_packed_ids_give_the_texts_back(docs_of):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["alpha", "été", "Straße", "42", "\n", "don't"]) for _ in range(rng.randrange(0, 150)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "long text " * 3000), (103, "x" * 50_000)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        tokenizer = encoding(file.read())
    pieces = defaultdict(dict)
    for row in pack_tokens(docs_of(rows), capacity=64, window=3000).collect():
        ids = np.frombuffer(row["ids"], dtype="<u2")
        assert len(ids) == 64 and (ids[row["n_tokens"]:] == tokenizer.n_vocab).all()
        assert row["segment_ends"][-1] == row["n_tokens"] and row["position_resets"] == [0, *row["segment_ends"][:-1]]
        for start, end, doc_id, offset in zip(row["position_resets"], row["segment_ends"], row["doc_ids"], row["doc_offsets"]):
            pieces[doc_id][offset] = ids[start:end].tolist()
    for doc_id, text in rows:
        ids = []
        for offset in sorted(pieces[doc_id]):
            assert offset == len(ids)
            ids += pieces[doc_id][offset]
        assert tokenizer.decode(ids) == (text or "")


def test_rows_are_those_of_a_plain_best_fit():
    rng = random.Random(9)
    for _ in range(30):
        sizes, rooms = [rng.randrange(1, 51) for _ in range(rng.randrange(0, 80))], []
        rows = best_fit_decreasing(sizes, 50)
        assert sorted(i for row in rows for i in row) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in row) <= 50 for row in rows)
        for size in sorted(sizes, reverse=True):
            fits = [k for k, room in enumerate(rooms) if room >= size]
            best = min(fits, key=lambda k: rooms[k], default=None)
            if best is None:
                rooms.append(50 - size)
            else:
                rooms[best] -= size
        assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)


def test_no_documents(docs_of):
    assert pack_tokens(docs_of([])).collect() == []


def test_white_space_of_any_length():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    n = packing.LONG_SPACE
    for text in (" " * n + "word", "a" + "\n" * n, "a" + " \n" * n + "\tb" + "\u3000" * (n + 5) + "c", " " * (n - 1) + "x"):
        assert token_ids(ranks, text) == encoding(ranks).encode_ordinary(text)
    endless = "a" + " " * 2_000_000 + "b"
    assert encoding(ranks).decode(token_ids(ranks, endless)) == endless
