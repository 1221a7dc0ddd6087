import random

from tillhouse.llm.mixing import mix_sources, source_targets


def test_targets_are_capped_and_shared_again():
    # 150 % of 400 words; c may give 20 at most, which leaves 580 for a and b by 5 to 2, and b gives the rest of a's cap
    assert source_targets({"a": 190, "b": 200, "c": 10}) == {"a": 380.0, "b": 200.0, "c": 20.0}
    assert source_targets({}) == {} and source_targets({None: 0}) == {None: 0.0}


def test_each_source_comes_close_to_its_target(spark):
    rng, rows = random.Random(6), []
    for source, n in (("b", 900), ("a", 150), ("é", 80), (None, 60), ("z", 1)):
        rows += [(len(rows) + i, " ".join("w" * rng.choice([1, 5, 40, 300])), source) for i in range(n)]
    rows += [(9000, None, "a"), (9001, " \t", "b"), (None, "x y", "a"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as copies")
    found = mix_sources(docs.repartition(5)).collect()
    again = mix_sources(docs.repartition(2)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, again), key=str) and len(found) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for _, _, s in rows}
    targets = source_targets(sizes)
    for source in sizes:
        own = [r for r in found if r["source"] == source]
        assert {(r["source_size"], r["target"]) for r in own} == {(sizes[source], targets[source])}
        assert all(0 <= r["copies"] <= 2 for r in own)
        if source != "z":
            assert abs(sum(r["size"] * r["copies"] for r in own) - targets[source]) <= max(3, 0.01 * targets[source])


def test_no_documents(docs_of):
    assert mix_sources(docs_of([])).collect() == []
