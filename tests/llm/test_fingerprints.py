import random
import re

from pyspark.sql import functions as F

from tripflow.llm.fingerprints import compare_versions, passage_marks


def compared(spark, pairs):
    frame = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                  "doc_id BIGINT, old STRING, new STRING")
    marked = frame.select("doc_id", passage_marks(F.col("old")).alias("old"),
                          passage_marks(F.col("new")).alias("new"))
    return {r.doc_id: r for r in compare_versions(marked, "old", ["new"]).collect()}


def likeness(a, b):
    a, b = (set(re.split(r"(?<=[.!?])\s+|\n+", text or "")) for text in (a, b))
    return len(a & b) / len(a | b)


def test_likeness_is_exact_for_every_size_of_difference(spark):
    draw = random.Random(8)
    pairs = [(None, ""), ("", "a"), ("a. b.", "a. b."), ("a\nb\na", "b\n\na"), ("x " * 50_000, "x")]
    pairs.append(("line 277347", "line 544861"))    # their marks agree in 33 bits
    for size in (3, 10, 40, 200, 1500):
        for share in (0, 0.02, 0.3, 1):
            old = [f"passage {draw.random()}." for _ in range(size)]
            new = [f"other {draw.random()}." if draw.random() < share else p for p in old]
            pairs.append((" ".join(old), "\n".join(new)))
    rows = compared(spark, pairs)
    assert len(rows) == len(pairs)
    for i, (old, new) in enumerate(pairs):
        assert abs(rows[i].new_likeness - likeness(old, new)) < 1e-9, i
        same = likeness(old, new) == 1
        assert (rows[i].old_fingerprint == rows[i].new_fingerprint) == same


def test_runs_without_python_workers_and_on_empty_tables(spark):
    assert compared(spark, []) == {}
    marked = spark.range(3).select("id", passage_marks(F.col("id")).alias("a")).withColumn("b", F.col("a"))
    plan = compare_versions(marked, "a", ["b"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
