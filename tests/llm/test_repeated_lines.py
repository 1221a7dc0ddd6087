import random
import re
from collections import defaultdict

import pytest

from tillhouse.llm.repeated_lines import drop_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))


def by_hand(rows):
    found = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                found[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(found[key(x)]) < 3 or i == max(found[key(x)])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_lines_kept_equal_those_counted_by_hand(spark, docs_of, partitions):
    rng = random.Random(partitions)
    common = [f"this line is found in many places {i}" for i in range(12)] + ["short", "", "é" * 19, "é" * 20]
    rows = [(i, "\n".join(rng.choice([" {}", "{}\t", "{}"]).format(rng.choice(common)) if rng.random() < 0.6
                          else f"a line of its own, number {rng.random()}" for _ in range(rng.randrange(1, 12))))
            for i in range(120)]
    rows = [(i, t + "\nTHE ONE line that every document holds\nthe one line that every document holds") for i, t in rows]
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, rows[0][1]), (7, rows[7][1]), (8, rows[9][1]),
             (503, "x" * 200_000 + "\n" + common[0])]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted(map(tuple, drop_repeated_lines(docs_of(rows)).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == by_hand(rows)


def test_no_documents(docs_of):
    assert drop_repeated_lines(docs_of([])).collect() == []
