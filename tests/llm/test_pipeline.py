import os

import corpus_pipeline
from tillhouse.session import shared_dir


def test_stages_keep_the_columns_and_do_their_work(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, smallest)
        assert kept.dtypes == docs.dtypes, name
        docs = corpus_pipeline.keep(kept, "test-stage")
    assert 0 < docs.select("doc_id").distinct().count() < before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, smallest).count() > 0


COLUMNS = "doc_id long, text string, source string, score string, copies int, doc string, others int"


def tables(spark, folder):
    """Labels and benchmark items made up for the test."""
    labels = [(i, i % 2) for i in range(40)] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, " ".join(f"b{i}" for i in range(30))), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_odd_rows_and_columns_named_like_their_own(spark, tmp_path):
    tables(spark, tmp_path)
    good = {i: " ".join(f"word{i * 97 + j}" for j in range(60)) for i in range(1, 40, 2)}
    rows = [(i, good.get(i, "BUY!! NOW!! " * 30), "ab"[i % 3 % 2], "s", 1, "d", 2) for i in range(40)]
    rows += [(100, good[1], None, None, None, None, None), (101, "b0 " + " ".join(f"b{i}" for i in range(30)), "a", "s", 1, "d", 2),
             (None, good[5] + " more", "a", "s", 1, "d", 2), (102, None, "b", "s", 1, "d", 2), (103, "", "b", "s", 1, "d", 2),
             (104, "long words " * 20_000, "c", "s", 1, "d", 2), rows[3]]
    docs = spark.createDataFrame(rows, COLUMNS)
    by_name = {name: stage for name, stage in corpus_pipeline.STAGES}

    def ids(name):
        kept = by_name[name](spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert set(found) <= set(docs.collect())
        return [r["doc_id"] for r in found]

    everything = sorted((r[0] for r in rows), key=str)
    quality = ids("keep good documents")
    assert set(good) <= set(quality) and not set(quality) & set(range(0, 40, 2))
    # 0 stands for all the even ones, which are equal; 1 for its copy 100; 5 for the one without an id; 3 stays once
    apart = ids("drop near-duplicates")
    assert sorted(apart, key=str) == sorted([0, *good, 101, 102, 103, 104], key=str)
    assert sorted(ids("drop benchmark passages"), key=str) == [i for i in everything if i != 101]
    mixed = ids("mix sources")  # the long text leaves room to take all of source a twice
    assert None in mixed and not {102, 103} & set(mixed) and max(mixed.count(i) for i in set(mixed) - {3}) <= 2 and mixed.count(3) <= 4
    assert by_name["pack tokens"](spark, docs, str(tmp_path)).count() > 0


def test_rows_without_an_id_or_with_a_shared_one_count_for_themselves(spark, tmp_path):
    tables(spark, tmp_path)
    passage, clean = " ".join(f"b{i}" for i in range(30)), " ".join(f"c{i}" for i in range(30))
    rows = [(i, text, "a", "s", 1, "d", 2) for i, text in ((None, passage), (7, passage), (7, clean), (None, clean), (None, clean))]
    docs, by_name = spark.createDataFrame(rows, COLUMNS), dict(corpus_pipeline.STAGES)
    clear = by_name["drop benchmark passages"](spark, docs, str(tmp_path))
    assert sorted(((r["doc_id"], r["text"]) for r in clear.collect()), key=str) == [(7, clean), (None, clean), (None, clean)]
    apart = by_name["drop near-duplicates"](spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in apart) == [(7, passage), (7, clean)]


def test_stages_take_an_empty_table(spark, tmp_path):
    tables(spark, tmp_path)
    docs = spark.createDataFrame([], COLUMNS)
    assert all(stage(spark, docs, str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_near_duplicates_leave_no_working_tables(spark, docs_of):
    def folders():
        return {f.rsplit("-", 1)[0] for f in set(os.listdir(root)) - before}

    root = shared_dir(spark).removeprefix("file:")
    before = set(os.listdir(root))
    docs = docs_of([(i, " ".join(f"w{i // 2}x{j}" for j in range(30))) for i in range(10)])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2, 4, 6, 8]
    assert {"rows", "members"} <= folders() and not {"sketches", "full-sets", "sets", "bands"} & folders()
