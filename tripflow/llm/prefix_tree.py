"""Find what conversations have in common: a trie over their turns.

Every turn becomes an id of 16 bytes, 12 of a digest of role and text and 4 with
the text's number of words, big-endian; a conversation's key is the chain of its
turns' ids.  Keys are range-partitioned and sorted, so each task reads a stretch
of the trie.  It puts the keys of one batch after the other into an adaptive
radix tree, whose inner nodes have a layout for 4, 16, 48 or 256 children and
stand only where keys part; a walk over it returns a node wherever a turn ends.

Nodes on the path to a batch's first or last key may go on in a neighbouring
batch.  They come back in parts, which are added up, together with corrections
for what two neighbours both counted.  So copies of one conversation, or a first turn
that a third of all share, are spread over tasks like anything else.

A conversation's key has to fit into a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripflow.session import work_dir

TURN = 16                   # bytes of a turn's id
_WORDS = 4                  # of them, at the end, its number of words
WORD = "[^\\x20\\x09-\\x0D]+"
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PARTS = ("node BINARY, parent BINARY, depth BIGINT, conv_id BIGINT, parent_conv_id BIGINT, "
          + ", ".join(f"{name} BIGINT" for name in _SUMS)
          + ", ends_sha256 STRING, ids BINARY, part BIGINT, place BIGINT, first_key BINARY, last_key BINARY")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_keys(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
              role_column: str = "role", text_column: str = "text") -> DataFrame:
    """``conv_id`` and ``key`` of every conversation, its turns in order.

    A null turn number comes first, and turns of equal number follow their
    content's digest; repeated rows are turns of their own.  Null roles and
    texts are empty.  Rows without a conversation id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn_id = F.concat(F.upper(F.substring(digest, 1, 2 * (TURN - _WORDS))),
                       F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("bigint")), 2 * _WORDS, "0"))
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn_column).alias("turn"), turn_id.alias("id"))))
    return (conversations.where(F.col(id_column).isNotNull())
            .groupBy(F.col(id_column).cast("bigint").alias("conv_id"))
            .agg(F.unhex(F.array_join(turns.getField("id"), "")).alias("key")))


def _shared(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


class _Node:
    """The first ``depth`` bytes of ``key``; those below the parent's depth are not stored again.

    Up to 4 or 16 children are searched by their labels, up to 48 found through
    an index of all bytes, and more stand in a table of 256.
    """

    __slots__ = ("key", "depth", "room", "labels", "children", "ids")

    def __init__(self, key: bytes, depth: int, ids: np.ndarray | None = None):
        self.key, self.depth, self.ids = key, depth, ids
        self.room, self.labels, self.children = 4, bytearray(), []

    def slot(self, label: int) -> int:
        """Place of a child, -1 if there is none."""
        if self.room == 256:
            return label if self.children[label] else -1
        if self.room == 48:
            return self.labels[label] - 1
        return self.labels.find(label)

    def add(self, label: int, child: _Node) -> None:
        if self.room < 256 and len(self.children) == self.room:
            self._grow()
        if self.room == 256:
            self.children[label] = child
            return
        self.children.append(child)
        if self.room == 48:
            self.labels[label] = len(self.children)
        else:
            self.labels.append(label)

    def _grow(self) -> None:
        if self.room == 4:
            self.room = 16
        elif self.room == 16:
            index = bytearray(256)
            for place, label in enumerate(self.labels, 1):
                index[label] = place
            self.room, self.labels = 48, index
        else:
            table = [None] * 256
            for label, place in enumerate(self.labels):
                if place:
                    table[label] = self.children[place - 1]
            self.room, self.labels, self.children = 256, bytearray(), table


def _insert(root: _Node, key: bytes, ids: np.ndarray) -> None:
    node = root
    while len(key) > node.depth:
        label = key[node.depth]
        slot = node.slot(label)
        if slot < 0:
            node.add(label, _Node(key, len(key), ids))
            return
        child = node.children[slot]
        same = node.depth + _shared(key[node.depth:child.depth], child.key[node.depth:child.depth])
        if same < child.depth:
            between = _Node(child.key, same)
            between.add(child.key[same], child)
            node.children[slot] = child = between
        node = child
    node.ids = ids


def _listed(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _paths(key: bytes) -> list[bytes]:
    """A name for every beginning of a key that ends with a turn."""
    running, names = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(key) + 1, TURN):
        running.update(key[max(0, at - TURN):at])
        names.append(running.copy().digest())
    return names


def _batch_nodes(keys: list[bytes], ids: list[np.ndarray]) -> list[dict]:
    """All nodes of some sorted keys, each with the ascending ids of its conversations."""
    root = _Node(b"", 0)
    for key, own in zip(keys, ids):
        _insert(root, key, own)
    nodes, waiting = [], [(root, -1)]
    while waiting:
        node, above = waiting.pop()
        nodes.append((node, above))
        waiting.extend((child, node.depth) for child in node.children if child)

    first, last = keys[0], keys[-1]
    first_names, last_names = _paths(first), _paths(last)

    def border(key: bytes, at: int) -> bytes | None:
        if first[:at] == key[:at]:
            return first_names[at // TURN]
        return last_names[at // TURN] if last[:at] == key[:at] else None

    below: dict[int, tuple] = {}
    found: list[dict] = []
    for node, above in reversed(nodes):
        least, convs, leaves, saved, tops = None, 0, 0, 0, []
        if node.ids is not None:
            least, convs = int(node.ids[0]), len(node.ids)
        for child in node.children:
            if child:
                other = below.pop(id(child))
                least = other[0] if least is None else min(least, other[0])
                convs, leaves, saved = convs + other[1], leaves + other[2], saved + other[3]
                tops = tops + other[4] if tops else other[4]
        for at in range(node.depth // TURN * TURN, above, -TURN):
            leaves = leaves or 1
            saved += (convs - 1) * int.from_bytes(node.key[at - _WORDS:at], "big") if at else 0
            row = {"depth": at // TURN, "conv_id": least, "n_convs": convs, "n_children": len(tops),
                   "n_leaves": leaves, "saved_tokens": saved, "node": border(node.key, at)}
            if node.ids is not None and at == node.depth:
                listed = _listed(node.ids)
                # Conversations like the first or last may go on in the neighbouring batch.
                if node.key in (first, last):
                    row["ids"] = listed
                else:
                    row["ends_sha256"] = hashlib.sha256(listed).hexdigest()
            for top in tops:
                top["parent_conv_id"], top["parent"] = least, row["node"]
            tops = [row]
            found.append(row)
        below[id(node)] = least, convs, leaves, saved, tops
    return found


def _seam(before: bytes, after: bytes) -> Iterator[dict]:
    """What two neighbouring batches both counted, given the last key of one and the first of the other."""
    shared = _shared(before, after) // TURN
    twice = 1 if after[:len(before)] == before else 0
    names, saved = _paths(after[:shared * TURN]), 0
    for depth in range(shared, -1, -1):
        saved += int.from_bytes(after[depth * TURN - _WORDS:depth * TURN], "big") if depth else 0
        yield {"node": names[depth], "depth": depth, "n_convs": 0, "n_children": -(depth < shared),
               "n_leaves": -twice, "saved_tokens": saved}


def _table(rows: Iterator[dict] | list[dict]) -> pa.RecordBatch:
    types = {"BINARY": pa.binary(), "BIGINT": pa.int64(), "STRING": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in
                        (field.split() for field in _PARTS.split(", "))])
    return pa.RecordBatch.from_pylist(list(rows), schema=schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes and parts of nodes from the sorted keys of one task."""
    part, edge, before = TaskContext.get().partitionId(), None, None
    for place, batch in enumerate(batches):
        if not batch.num_rows:
            continue
        keys, ids = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        begins = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
        distinct = [keys[i] for i in begins]
        rows = _batch_nodes(distinct, np.split(ids, begins[1:]))
        for row in rows:
            if "ids" in row:
                row |= {"part": part, "place": place}
        if before is not None:
            rows += _seam(before, distinct[0])
        edge, before = distinct[0] if edge is None else edge, distinct[-1]
        yield _table(rows)
    if edge is not None:
        yield _table([{"part": part, "first_key": edge, "last_key": before}])


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, after in zip(*(column.to_pylist() for column in batch.columns)):
            yield _table(_seam(before, after))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each node's id lists, which arrive in order, without gathering them."""
    node, running = None, None
    done: list[tuple[bytes, str]] = []
    for batch in batches:
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = own, hashlib.sha256(ids)
            else:
                running.update(b"," + ids)
    if running:
        done.append((node, running.hexdigest()))
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                      pa.array([d for _, d in done], pa.string())],
                                     names=["node", "digest"])


def prefix_nodes(keys: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations that ``turn_keys`` returned.

    The root has depth 0 and holds all conversations, also those with an empty
    key.  Columns: ``conv_id``, the smallest of the node's conversations, and
    ``depth``, which together name the node; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves``, the nodes without children at or below it;
    ``saved_tokens``, the words that need not be read again at or below it
    when each beginning is read once; ``ends_sha256``, digest of the ids of
    conversations that end here, ascending and joined by commas.
    No conversations have no nodes.
    """
    spark = keys.sparkSession
    folder = work_dir(spark, "prefix-tree")
    (keys.select("key", "conv_id").repartitionByRange("key", "conv_id")
     .sortWithinPartitions("key", "conv_id").mapInArrow(_parts, _PARTS).write.parquet(folder))
    parts = spark.read.schema(_PARTS).parquet(folder)

    # One row for each task that had any keys.
    edges = parts.where("first_key IS NOT NULL").select(
        "last_key", F.lead("first_key").over(Window.orderBy("part")).alias("next_key"))
    seams = edges.where("next_key IS NOT NULL").mapInArrow(_seams, _PARTS)
    digests = (parts.where("ids IS NOT NULL").select("node", "ids", "part", "place")
               .repartition("node").sortWithinPartitions("node", "part", "place")
               .select("node", "ids").mapInArrow(_digests, "node BINARY, digest STRING"))
    joined = (parts.where("node IS NOT NULL").union(seams).groupBy("node")
              .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"),
                   F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS],
                   F.max("ends_sha256").alias("ends_sha256"))
              .join(digests, "node", "left")
              .withColumn("ends_sha256", F.coalesce("digest", "ends_sha256")))

    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    whole = parts.where("node IS NULL AND first_key IS NULL")
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    beside = [c for c in columns if c != "parent_conv_id"]
    below_joined = (whole.where("parent IS NOT NULL").select("parent", *beside)
                    .union(joined.select("parent", *beside)).join(parents, "parent", "left"))
    return (whole.where("parent IS NULL").select(*columns).union(below_joined.select(*columns))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))
