import random

from tillhouse.llm.quality import fit_quality, score_quality


def made_up_texts(n, seed):
    """Prose of invented words, and the same with shouting or runs of marks."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice(["ta", "ro", "mi", "en", "ul"]) for _ in range(rng.randrange(1, 4))) for _ in range(80)]
        good = i % 4 != 0
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark, docs_of):
    rows = made_up_texts(240, 1)
    docs = docs_of([(i, t) for i, t, _ in rows] + [(1000, None), (1001, ""), (None, "ta ro"), (1, rows[1][1])])
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:160]] + [(None, 1), (3, None), (9999, 0)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels), "doc_id").collect()
    assert len(scored) == 244 and all(0 <= r["score"] <= 1 for r in scored)
    truth = {i: q for i, _, q in rows[160:]}
    right = [(r["score"] >= 0.5) == bool(truth[r["doc_id"]]) for r in scored if r["doc_id"] in truth]
    assert sum(right) >= 0.95 * len(right)


def test_labels_of_no_or_one_class(spark, docs_of):
    docs = docs_of([(i, f"text {i}") for i in range(8)])
    for labels, low, high in (([], 0.5, 0.5), ([(i, 1) for i in range(8)], 0.8, 1.0)):
        scorer = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert all(low <= r["score"] <= high for r in score_quality(docs, scorer, "doc_id").collect())
