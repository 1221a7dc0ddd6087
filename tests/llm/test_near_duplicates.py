import random
import re

from tillhouse.llm.graph import components
from tillhouse.llm.near_duplicates import near_duplicates


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """Every pair compared, then the smallest reachable id."""
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sorted(((i, len(shingles(t)), None if i is None else root(i), i is None or root(i) == i) for i, t in rows),
                  key=str)


def made_up_rows(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows, shared = [], [rng.choice(words) for _ in range(40)]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([1, 3, 5, 8, 12, 40, 200]))]
        if rng.random() < 0.4:
            base += shared
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


def test_groups_equal_those_of_all_pairs(docs_of):
    rows = made_up_rows(1)
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "One"), (904, "one"), (905, "one two"), (1, rows[0][1]),
             (None, rows[0][1]), (906, "x" * 300_000), (907, "Été a b c d e"), (908, "été a b c d e"),
             (907, rows[5][1])]
    assert sorted(map(tuple, near_duplicates(docs_of(rows)).collect()), key=str) == groups(rows)


def test_short_texts_that_hold_one_another_are_linked(docs_of):
    rng = random.Random(2)
    longer = [[f"w{rng.randrange(10 ** 6)}" for _ in range(8)] for _ in range(400)]
    rows = [(2 * i + j, " ".join(words[:8 - j])) for i, words in enumerate(longer) for j in (0, 1)]
    assert sorted(map(tuple, near_duplicates(docs_of(rows)).collect()), key=str) == groups(rows)


def test_a_large_bucket_is_compared_in_blocks(docs_of, monkeypatch):
    from tillhouse.llm import near_duplicates as module
    monkeypatch.setattr(module, "BLOCK", 8)
    monkeypatch.setattr(module, "STAR", 3)
    rng = random.Random(5)
    base = [f"v{i}" for i in range(120)]
    rows = []
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randrange(1, 7)):
            copy[rng.randrange(120)] = f"n{rng.random()}"
        rows.append((i, " ".join(copy)))
    assert sorted(map(tuple, near_duplicates(docs_of(rows)).collect()), key=str) == groups(rows)


def test_no_documents(docs_of):
    assert near_duplicates(docs_of([])).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(60, 50), (60, 55), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 55: 50, 60: 50}
