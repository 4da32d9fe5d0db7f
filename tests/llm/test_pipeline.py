import struct

import corpus_pipeline
from tests.llm.helpers import documents


def whole(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = whole(spark, small_dir, "documents")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        kept = kept.checkpoint()
        rows = kept.count()
        assert left * 0.5 < rows <= left, name
        docs, left = kept, rows
    assert left < whole(spark, small_dir, "documents").count()


def test_run_encodes_what_is_left(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    texts = {r.doc_id: r.text for r in whole(spark, small_dir, "documents").collect()}
    assert 0 < len(rows) < len(texts)
    assert all(len(struct.unpack(f"<{r.n_tokens}I", r.ids)) == r.n_tokens for r in rows)


def test_lines_of_large_groups_survive_once(spark, small_dir):
    docs = documents(spark, ["same line\nother line"] * 12 + ["same line\nown", "", None])
    rows = {r.doc_id: r.text for r in
            corpus_pipeline.drop_repeated_lines(spark, docs, small_dir).collect()}
    assert rows == {0: "same line\nother line", 12: "own", 13: "", 14: None}


def test_one_near_duplicate_stays(spark, small_dir):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, ["x y z", text, text + " end", text, None, None])
    rows = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 4, 5]
