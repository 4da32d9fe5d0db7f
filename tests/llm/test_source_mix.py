import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripflow.llm import jobs, source_mix

WORDS = re.compile("[^\x20\x09-\x0D]+")


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows],
                                 "doc_id BIGINT, source STRING, text STRING, size INT, block STRING")


def test_targets_stop_at_the_limit_and_the_rest_is_shared():
    targets = source_mix.share_out({"a": 10, "b": 100, "c": 300, None: 0},
                                   {"a": 3, "b": 1, "c": 2, None: 3}, 615, 2)
    assert targets == pytest.approx({"a": 20, "b": 595 / 3, "c": 2 * 595 / 3, None: 0})


def test_shards_divide_the_quotas_exactly():
    quotas = np.array([1000, 0, 37, 1])
    shards = list(source_mix.shard_draws(quotas, 7, 0, 7, 5))
    assert [s for s, _, _ in shards] == list(range(7))
    assert sum(count for _, _, count in shards).tolist() == quotas.tolist()
    assert {int(count.sum()) for _, _, count in shards} <= {148, 149}
    for (_, begin, count), (_, after, _) in zip(shards, shards[1:]):
        assert (begin + count == after).all()
    part = list(source_mix.shard_draws(quotas, 7, 3, 5, 5))
    assert [p[2].tolist() for p in part] == [s[2].tolist() for s in shards[3:5]]


def test_pieces_cover_their_documents(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, " ".join(f"{i}.{j}" for j in range(i * 13 % 400)))
            for i in range(120)] + [(500, "s0", None), (501, "s1", " \n"), (502, "only", "one"),
                                    (503, "s2", "word " * 30000), (504, "empty", None)]
    docs = table(spark, rows)
    sized = source_mix.measure(docs)
    sizes = source_mix.source_sizes(sized)
    mix, plan = source_mix.mix_sources(sized, dict.fromkeys(sizes, 1), 1.5, 2, shard_words=3000)
    found = mix.collect()
    assert sorted(found) == sorted(source_mix.mix_sources(
        sized.repartition(5), dict.fromkeys(sizes, 1), 1.5, 2, shard_words=3000)[0].collect())

    texts = {i: WORDS.findall(text or "") for i, _, text in rows}
    drawn, by_source, of = defaultdict(Counter), Counter(), {i: s for i, s, _ in rows}
    for r in found:
        assert 0 <= r["first"] < r["first"] + r.words <= len(texts[r.doc_id])
        drawn[r.doc_id].update(range(r["first"], r["first"] + r.words))
        by_source[of[r.doc_id]] += r.words
    assert all(max(c.values()) <= 2 for c in drawn.values())
    for source in plan:
        assert source.size == sum(len(texts[i]) for i in texts if of[i] == source.name)
        assert abs(by_source[source.name] - source.target) <= max(1, source.size / 32)
    assert len({r.shard for r in found}) > 5

    pieces = source_mix.mixed_texts(docs, mix).collect()
    assert Counter((r.doc_id, r["first"], r.text) for r in pieces) == Counter(
        (r.doc_id, r["first"], " ".join(texts[r.doc_id][r["first"]:r["first"] + r.words]))
        for r in found)


def test_empty_table(spark):
    mix, plan = source_mix.mix_sources(source_mix.measure(table(spark, [])), {})
    assert mix.collect() == [] and plan == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()
    rows = jobs.source_mixture(spark, f"{data_root}/{folder}").collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == sorted(
        (d.doc_id, len(WORDS.findall(d.text or ""))) for d in docs)
    sizes, taken, target = Counter(), Counter(), {}
    of = {d.doc_id: d.source for d in docs}
    for r in rows:
        assert r.taken <= 2 * r["size"]
        sizes[of[r.doc_id]] += r["size"]
        taken[of[r.doc_id]] += r.taken
        target[of[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, words in taken.items():
        assert abs(words - target[source]) <= max(2, sizes[source] / 32)
