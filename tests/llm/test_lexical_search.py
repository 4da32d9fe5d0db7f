import math
import re
from collections import Counter

import pytest

from tests.llm.helpers import documents
from tripflow.llm import jobs, lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def expected(docs, items, best):
    """Score every document for every item, by plain Python."""
    own = {i: Counter(terms(text)) for i, text in docs.items()}
    held = [c for c in own.values() if c]
    n_docs, n_terms = len(held), sum(c.total() for c in held)
    found = []
    for item, text in items.items():
        scores = []
        for i, counts in own.items():
            score = 0
            for term in set(terms(text)):
                df = sum(term in c for c in held)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                if counts[term]:
                    length = 100 - 50 + 50 * counts.total() * n_docs // n_terms
                    score += weight * (1000000000 * counts[term]
                                       // (1000 * counts[term] + 20 * length))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score)
                  for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


TEXTS = [None, "", "  ,;-", "The cat; the CAT, the cat!", "cat", "Élan élan ÉLAN naïve-cat 42", "dog " * 500,
         "dog cat " * 3, "cat dog", "cat dog", "cat dog", " ".join(f"w{i}" for i in range(5000)) + " dog",
         "w1 w2 w3", "rare", "日本語 dog"]
ITEMS = {1: "cat", 2: "the dog", 3: None, 4: "", 5: "nowhere", 6: "W1 w77 w4999 rare élan", 7: "日本語"}


@pytest.mark.parametrize("best", [1, 3, 50])
def test_matches_brute_force(spark, best, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    items = spark.createDataFrame(list(ITEMS.items()), "item_id BIGINT, text STRING")
    rows = lexical_search.rank_documents(documents(spark, TEXTS), items, best).collect()
    assert sorted(map(tuple, rows)) == expected(dict(enumerate(TEXTS)), ITEMS, best)


def test_blocks_of_one_task_exclude_only_lower_scores(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "37")      # every batch is a block of its own
    texts = [f"red{i % 7} blue{i % 5} " * (i % 4 + 1) + "green " * (i % 9) for i in range(400)]
    items = spark.createDataFrame([(1, "red3 blue2"), (2, "green"), (3, "red1 green")],
                                  "item_id BIGINT, text STRING")
    rows = lexical_search.rank_documents(documents(spark, texts).coalesce(1), items, 10).collect()
    spark.conf.set(size, before)
    assert sorted(map(tuple, rows)) == expected(
        dict(enumerate(texts)), {1: "red3 blue2", 2: "green", 3: "red1 green"}, 10)


def test_empty_tables_and_repeated_rows(spark):
    items = spark.createDataFrame([(1, "cat"), (1, "dog"), (1, "dog")], "item_id BIGINT, text STRING")
    assert lexical_search.rank_documents(documents(spark, []), items).collect() == []
    docs = documents(spark, ["cat dog", "cat", "bird"])
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
    rows = lexical_search.rank_documents(docs.union(docs), items).collect()
    assert [(r.rank, r.doc_id) for r in sorted(rows, key=lambda r: r["rank"])] == [
        (1, 0), (2, 0), (3, 1), (4, 1)]


def test_job(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{name}.parquet").collect()
                   for name in ("documents", "benchmark"))
    assert sorted(map(tuple, jobs.benchmark_search(spark, small_dir).collect())) == expected(
        {r.doc_id: r.text for r in docs}, {r.item_id: r.text for r in items}, 50)
