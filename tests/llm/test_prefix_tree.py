import hashlib
import random
import re
from collections import defaultdict

import pytest

from tripflow.llm import prefix_tree

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth INT, node STRING"


def words(text):
    return len(re.findall("[^\x20\x09-\x0D]+", text))


def expected(conversations):
    """Nodes by plain Python, from each conversation's list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        parents = {p[:-1] for p in below if p}
        rows.append((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
                     sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
                     sum((len(members[p]) - 1) * words(p[-1][1]) for p in below if p),
                     hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()))
    return sorted(rows, key=str)


def nodes(keys):
    return sorted(map(tuple, prefix_tree.prefix_nodes(keys).collect()), key=str)


def table(spark, conversations):
    """Conversations invented for the test, as rows."""
    return spark.createDataFrame([(conv, i, role, text, 1, "x") for conv, turns in conversations.items()
                                  for i, (role, text) in enumerate(turns)], SCHEMA)


@pytest.mark.parametrize("records", [3, 40, 10000])
def test_matches_brute_force(spark, records):
    draw = random.Random(records)
    conversations = {i: [(draw.choice("ab"), f"{'word ' * draw.randrange(3)}{draw.randrange(3)}")
                         for _ in range(draw.randrange(1, 6))] for i in range(150)}
    conversations |= {200 + i: [("a", "hello there"), ("b", "same text")] for i in range(60)}
    conversations |= {300 + i: [("a", f"first turn {i}")] for i in range(70)}
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, str(records))      # nodes go on from one batch to the next
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")    # and between tasks
    found = nodes(prefix_tree.turn_keys(table(spark, conversations)))
    spark.conf.set(size, before)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "a", "x"), (1, 0, None, None), (1, 0, None, None), (2, 5, "a", "x"), (2, 7, "", ""),
            (None, 0, "a", "x"), (3, 0, "a", "x y " * 50000), (4, 0, "ab", "c"), (5, 0, "a", "bc")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    assert nodes(prefix_tree.turn_keys(docs)) == expected({
        1: [("a", "x"), ("", ""), ("", "")], 2: [("a", "x"), ("", "")], 3: [("a", "x y " * 50000)],
        4: [("ab", "c")], 5: [("a", "bc")]})


def test_long_conversation(spark):
    turns = [("user", f"turn {i}") for i in range(300)]
    conversations = {1: turns, 2: turns[:299], 3: turns + [("user", "more")]}
    assert nodes(prefix_tree.turn_keys(table(spark, conversations))) == expected(conversations)


def test_without_turns_and_without_conversations(spark):
    keys = spark.createDataFrame([(7, bytearray()), (4, bytearray())], "conv_id BIGINT, key BINARY")
    assert nodes(keys) == expected({4: [], 7: []})
    assert nodes(keys.limit(0)) == []
