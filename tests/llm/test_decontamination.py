import random

import pytest

from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import contaminated


@pytest.mark.parametrize("block_words", [2_000_000, 10])
def test_passages_are_found_in_any_order(spark, docs_of, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    item = [f"b{i}" for i in range(40)]
    other = [f"c{i}" for i in range(30)]
    filler = [f"f{rng.randrange(500)}" for _ in range(300)]
    docs = [
        (1, " ".join(filler[:100] + item + filler[100:])), (2, " ".join(w.upper() for w in item)),
        (3, " ".join(item[20:] + filler[:9] + item[:20])),  # reordered
        (4, " ".join(item[:15] + filler)), (5, " ".join(w for x in zip(item, filler) for w in x)),  # too little of it
        (6, " ".join(item[:20] + filler[:3] + other)), (7, " ".join(item[:12] * 9)), (8, None), (9, ""), (None, " ".join(item)),
        (10, "same " * 3000), (2, " ".join(item)),
    ]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short"), (5, ""), (6, "same " * 40)],
                                  "item_id long, text string")
    found = contaminated(docs_of(docs), bench).collect()
    assert sorted(((r["doc_id"], r["item_id"], r["matched_words"]) for r in found), key=str) == sorted(
        [(1, 1, 40), (2, 1, 40), (2, 1, 40), (3, 1, 40), (6, 1, 20), (6, 2, 30), (None, 1, 40), (10, 6, 40)], key=str)


def covered_by_hand(text, item):
    """Words of ``item`` covered by tiles of five or more words, the longest first, then by place in text and item."""
    text, item, taken, marks = text.lower().split(), item.lower().split(), set(), set()
    while True:
        best = (4, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n]
                       and a + n not in taken and b + n not in marks):
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < 5:
            return len(marks)
        taken.update(range(a, a + n))
        marks.update(range(b, b + n))


@pytest.mark.parametrize("pairs", [1_000_000, 7])
def test_tiles_equal_those_of_a_plain_search_however_many_seeds_match(spark, docs_of, monkeypatch, pairs):
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", pairs)
    rng = random.Random(5)
    phrase = "w1 w2 w3 w1 w2 w3 w4".split()  # shared by all items and repeated in texts
    items = [(k, " ".join(phrase * rng.randrange(1, 3) + [rng.choice("abc") for _ in range(rng.randrange(2, 14))])) for k in range(12)]
    docs = []
    for i in range(25):
        parts = [rng.choice(items)[1].split() for _ in range(3)]
        docs.append((i, " ".join(w for p in parts for w in p[rng.randrange(6):rng.randrange(6, 20)])))
    found = contaminated(docs_of(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = []
    for i, text in docs:
        for k, item in items:
            covered = covered_by_hand(text, item)
            if covered >= 0.5 * len(item.split()):
                expected.append((i, k, covered))
    assert expected and sorted((r["doc_id"], r["item_id"], r["matched_words"]) for r in found) == expected


def test_no_documents_and_no_benchmark(spark, docs_of):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(docs_of([(1, "a b c d e f")]), empty).collect() == []
    assert contaminated(docs_of([]), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")).collect() == []
