import os

from tillhouse.llm.storage import keep, keep_last


def test_only_the_last_table_stays(spark):
    steps, before = [], keep(spark.range(3), "before")

    def folder(df):
        return os.path.dirname(os.path.dirname(df.inputFiles()[0].removeprefix("file://")))

    def build():
        inner = keep_last(spark, lambda: keep(before.selectExpr("id + 1 as id"), "first").filter("id > 1"), "inner")
        steps.append(folder(inner))
        return keep(inner, "second").selectExpr("id * 10 as id")

    last = keep_last(spark, build, "last")
    assert sorted(r.id for r in last.collect()) == [20, 30] and before.count() == 3
    assert not os.path.exists(steps[0]) and os.path.exists(folder(last))
