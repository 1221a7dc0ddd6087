import hashlib
import random

from tillhouse.llm import conversation_trie as trie, positions
from tillhouse.llm.conversation_trie import conversation_trie
from tillhouse.llm.positions import with_positions

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(sequences):
    """Every prefix of every conversation, compared turn by turn."""
    members = {}
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(i) for i in sorted(ids) if len(sequences[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(df):
    assert df.columns == COLUMNS
    return sorted((tuple(r) for r in df.collect()), key=str)


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)


def made_up_conversations(rng, n, longest):
    """Invented chats that often begin alike."""
    sequences = {}
    for i in rng.sample(range(-50, 500), n):
        start = rng.choice(list(sequences.values()) or [[]])
        start = start[:rng.randrange(0, len(start) + 1)]
        sequences[i] = start + [(rng.choice(["user", "bot"]), rng.choice(["hé", "hello", ""])) for _ in range(rng.randrange(0, longest))]
    return sequences


def test_nodes_are_those_of_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(positions, "BLOCK", 4)  # so that conversations reach over several blocks
    monkeypatch.setattr(trie, "BLOCK", 4)
    sequences = made_up_conversations(random.Random(6), 80, 7)
    rows = [(i, t, role, text) for i, turns in sequences.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in sequences], "conv_id long")
    assert any(len(s) > 9 for s in sequences.values()) and any(not s for s in sequences.values())
    assert found(conversation_trie(table(spark, rows), ids)) == plain_trie(sequences)


def test_nulls_repeats_and_missing_ids(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 2, "bot", "x"), (2, 0, "user", "first"), (2, 1, "", ""), (2, 5, "bot", "x"),
            (3, 1, "bot", "x"), (3, 1, "bot", "x"), (None, 0, "user", "first")]
    first, empty, x = ("user", "first"), ("", ""), ("bot", "x")
    assert found(conversation_trie(table(spark, rows))) == plain_trie({1: [first, empty, x], 2: [first, empty, x], 3: [x, x]})


def test_no_conversations(spark):
    assert conversation_trie(table(spark, [])).collect() == []


def test_positions_within_groups(spark, monkeypatch):
    monkeypatch.setattr(positions, "BLOCK", 8)
    rows = [(0, None)] + [(0, i * 7 % 100) for i in range(100)] + [(g, 5) for g in range(1, 20)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(7)
    assert sorted(map(tuple, with_positions(df, "g", "v").collect()), key=str) == sorted(
        [(0, None, 1)] + [(0, v, v + 2) for v in range(100)] + [(g, 5, 1) for g in range(1, 20)], key=str)
