import hashlib
from collections import defaultdict

from tests.llm.helpers import documents
from tripflow.llm import jobs, line_dedup

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(texts, min_docs, keep_first=False):
    lines = {i: (t or "").split("\n") for i, t in enumerate(texts)}
    where = defaultdict(list)
    for i, own in lines.items():
        for at, line in enumerate(own):
            where[key(line)].append((i, at))
    gone = set()
    for name, places in where.items():
        if name and len({i for i, _ in places}) >= min_docs:
            gone |= set(sorted(places)[keep_first:])
    return {i: ("\n".join(x for at, x in enumerate(own) if (i, at) not in gone), len(own),
                sum((i, at) in gone for at in range(len(own)))) for i, own in lines.items()}


def dedup(docs, **options):
    rows = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs, **options)).collect()
    return {r.document.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in rows}


TEXTS = (["Header\n" + f"body {i}\n  HEADER \t\nÉnd\n\n" for i in range(4)]
         + [None, "", "header", "header\r\nénd", "x\n" * 200 + "header\nlast", "\n\n", "only me"]
         + [f"{'line ' * 3000}\nsame line\nSame Line" for _ in range(3)])


def test_matches_brute_force(spark):
    docs = documents(spark, TEXTS)
    for min_docs in (1, 2, 3, 8):
        for keep_first in (False, True):
            assert dedup(docs, min_docs=min_docs, keep_first=keep_first) == expected(
                TEXTS, min_docs, keep_first)


def test_repeated_rows_count_once_and_rows_without_id_stay(spark):
    docs = documents(spark, ["a\nb", "a\nc"])
    twice = docs.union(docs)
    assert dedup(twice, min_docs=3) == expected(["a\nb", "a\nc"], 3)
    unnamed = spark.createDataFrame([(None, "a\nb"), (1, "a"), (2, "a")], "doc_id BIGINT, text STRING")
    assert dedup(unnamed, min_docs=2)[None] == ("a\nb", 2, 0)


def test_empty_table(spark):
    assert dedup(documents(spark, [])) == {}


def test_runs_without_python_workers(spark):
    docs = documents(spark, TEXTS)
    plan = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_job_digests(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    ids = sorted(docs)
    wanted = expected([docs[i] for i in ids], 10)
    rows = jobs.line_digests(spark, small_dir).collect()
    assert {r.doc_id: (r.kept_sha256, r.n_lines, r.n_dropped) for r in rows} == {
        ids[i]: (hashlib.sha256(text.encode()).hexdigest(), n, gone)
        for i, (text, n, gone) in wanted.items()}
