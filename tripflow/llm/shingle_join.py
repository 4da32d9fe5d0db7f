"""Exact Jaccard join of documents on their word shingles, as linked groups.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold ``t``; the result gives every document the
smallest id that links lead to.  The steps:

1. Documents with equal sets are linked at once, and one of them stands for all.
2. Each shingle's document count is kept in a sorted table in a shared folder
   (shingles of a single document need no entry).
3. Each document sorts its set from rare to frequent.  Similar sets share a
   shingle among their first ``n - ceil(t n) + 1``.  If that first common one is
   rare, both documents are indexed under it.  If it is of the frequent class,
   so are all later common ones, and at similarity 0.75 they lie so dense that
   within the first ``n / 2 + 2`` two common shingles must stand side by side
   in both documents: those are indexed as pairs of neighbours.
4. Documents that meet under a key are verified on their whole sets, which
   tasks map into memory.  Only links that join two groups are reported, at
   most one for each document under a key, however many copies there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.sorted_shards import (RUN_SCHEMA, SortedShards, gathered_parts, hash_parts,
                                        merged_parts, mounted_path, sorted_runs, write_part)
from tripflow.llm.text_blocks import TextBlock, mix, text_blocks
from tripflow.operators.graph import connected_components
from tripflow.session import work_dir

SHINGLE_WORDS = 5
PERCENT = 75            # least similarity; pairs of neighbours are proven to suffice from here up
FREQUENT = 1000         # documents that hold a shingle of the frequent class
ROW_BITS = 24           # of a place, for the row; the file takes the others
ROWS, COLUMNS = 1024, 4096   # of the matrices that compare many sets at once
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingle hashes of every text, and where each text's begin.

    Fewer words than a shingle has form one shingle; no words form none.
    """
    first, last, edges = block.words()
    words = block.hashes(first, last)
    count = np.diff(edges)
    shingles = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    out = np.concatenate([[0], np.cumsum(shingles)])
    owner = np.repeat(np.arange(len(block)), shingles)
    start = np.arange(len(owner)) - out[owner] + edges[owner]
    hashed = np.zeros(len(owner), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = start + i < edges[owner + 1]
        if inside.all():
            hashed = hashed * _STEP + words[start + i]
        else:
            hashed[inside] = hashed[inside] * _STEP + words[start[inside] + i]
    hashed = mix(hashed)
    for a, b in zip(out[:-1], out[1:]):
        hashed[a:b].sort()
    distinct = np.append(True, (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1]))[:len(hashed)]
    return hashed[distinct], np.concatenate([[0], np.cumsum(distinct)])[out]


def set_hashes(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One hash for each text's whole set: its size and the sum of its scattered shingles."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])[edges]
    return mix(sums[1:] - sums[:-1] + np.diff(edges).astype(np.uint64) * _STEP)


def index_keys(shingles: np.ndarray, documents: np.ndarray,
               frequent_from: int = FREQUENT) -> np.ndarray:
    """Keys under which a document with these shingles can meet a similar one.

    ``documents`` is the number of documents that hold each shingle; those of
    at least ``frequent_from`` documents are the frequent class.
    """
    n = len(shingles)
    prefix = n + (-n * PERCENT // 100) + 1
    if (documents == 1).sum() >= prefix:
        return np.zeros(0, np.uint64)
    order = np.lexsort((shingles, documents))
    counts = documents[order]
    rare = shingles[order[:prefix][(counts[:prefix] > 1) & (counts[:prefix] < frequent_from)]]
    if counts[prefix - 1] < frequent_from:
        return rare
    longer = -(-n // 2) + 2
    frequent = shingles[order[:longer][counts[:longer] >= frequent_from]]
    return np.concatenate([rare, mix(frequent[:-1] * _STEP + frequent[1:])])


class StoredSets:
    """Shingle sets and ids of documents, by file and row, mapped into memory when needed."""

    def __init__(self, folder: str):
        self.folder = folder
        self._maps: dict = {}

    def _file(self, place: int) -> list[np.ndarray]:
        file = place >> ROW_BITS
        if file not in self._maps:
            self._maps[file] = [
                np.asarray(np.memmap(os.path.join(self.folder, f"{file:012d}.{name}"), kind, "r"))
                for name, kind in (("ids", np.int64), ("edges", np.int64), ("shingles", np.uint64))]
        return self._maps[file]

    def id(self, place: int) -> int:
        return int(self._file(place)[0][place & ((1 << ROW_BITS) - 1)])

    def shingles(self, place: int) -> np.ndarray:
        _, edges, shingles = self._file(place)
        row = place & ((1 << ROW_BITS) - 1)
        return shingles[edges[row]:edges[row + 1]]


class Groups:
    """Disjoint groups of documents that are known to be linked."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, node: int) -> int:
        while (up := self.above.get(node, node)) != node:
            self.above[node] = node = self.above.get(up, up)
        return node

    def join(self, a: int, b: int) -> bool:
        a, b = self.top(a), self.top(b)
        self.above[max(a, b)] = min(a, b)
        return a != b


def similar(common: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    return 100 * common >= PERCENT * (sizes_a + sizes_b - common)


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each of ``b``."""
    if len(a) == len(b) == 1:
        at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
        return np.array([[(b[0][at] == a[0]).sum()]])
    flat = [np.concatenate(side) for side in (a, b)]
    owner = [np.repeat(np.arange(len(side)), list(map(len, side))) for side in (a, b)]
    universe = np.intersect1d(*map(np.unique, flat), assume_unique=True)
    total = np.zeros((len(a), len(b)), dtype=np.float32)
    for begin in range(0, len(universe), COLUMNS):
        part = universe[begin:begin + COLUMNS]
        sides = []
        for shingles, row in zip(flat, owner):
            at = np.minimum(np.searchsorted(part, shingles), len(part) - 1)
            held = part[at] == shingles
            side = np.zeros((row[-1] + 1, len(part)), dtype=np.float32)
            side[row[held], at[held]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total.astype(np.int64)


def _join_leaders(ids: list[int], sets: list[np.ndarray], sizes: np.ndarray,
                  groups: Groups) -> list[tuple[int, int]]:
    """Links from single documents to all that resemble them, for as long as they are many.

    One pass over the sets finds all copies of a document, where comparing the
    copies with each other would take the square of their number.
    """
    links, leader = [], 0
    flat = np.concatenate(sets)
    starts = np.cumsum(sizes) - sizes
    led = np.zeros(len(ids), bool)
    while True:
        own = sets[leader]
        at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        common = np.add.reduceat((own[at] == flat).astype(np.int64), starts)
        match = similar(common, sizes[leader], sizes)
        links += [(ids[leader], ids[i]) for i in np.flatnonzero(match)
                  if groups.join(ids[leader], ids[i])]
        many = (match & ~led).sum() > max(1, len(ids) // 64)
        led |= match
        if led.all() or not many:
            return links
        leader = int(np.argmin(led))


def joining_links(ids: list[int], sets: list[np.ndarray], groups: Groups) -> list[tuple[int, int]]:
    """Links among documents that meet under a key, as far as they join different groups."""
    sizes = np.array(list(map(len, sets)))
    links = _join_leaders(ids, sets, sizes, groups)
    # Documents of one group lie side by side, so most of their blocks need no comparison.
    tops = np.array([groups.top(x) for x in ids])
    order = np.argsort(tops, kind="stable")
    blocks = [order[i:i + ROWS] for i in range(0, len(ids), ROWS)]
    for i, rows in enumerate(blocks):
        for columns in blocks[i:]:
            if (tops[rows] == tops[rows[0]]).all():
                columns = columns[tops[columns] != tops[rows[0]]]
            if not len(columns):
                continue
            match = similar(_common([sets[x] for x in rows], [sets[x] for x in columns]),
                            sizes[rows, None], sizes[columns])
            for row, others in zip(rows, match):
                near, at = np.unique(tops[columns[others]], return_index=True)
                apart = near != tops[row]
                for other in columns[others][at[apart]]:
                    groups.join(ids[row], ids[other])
                    links.append((ids[row], ids[other]))
                if apart.any():
                    tops[np.isin(tops, np.append(near, tops[row]))] = groups.top(ids[row])
    return links


def linked_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  frequent_from: int = FREQUENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included.  Null texts and texts without words have no
    shingles and link with nothing.  Ids are integers; rows without one are
    left out, and rows that repeat an id count as one document.  The choice of
    ``frequent_from`` changes the work, never the result.
    """
    spark = docs.sparkSession
    folder = mounted_path(work_dir(spark, "shingles"))
    copy_folder, count_folder, set_folder, group_folder = (
        os.path.join(folder, name) for name in ("copies", "counts", "sets", "groups"))
    for name in (copy_folder, count_folder, set_folder, group_folder):
        os.makedirs(name)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                        F.col(text_column).cast("string").alias("text")).where("doc_id IS NOT NULL")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                shingles, edges = shingle_sets(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, len(block)), pa.array(np.diff(edges)),
                     pa.array(set_hashes(shingles, edges).view(np.int64))],
                    names=["doc_id", "n_shingles", "content"])

    measured = f"{folder}/measured"
    texts.mapInArrow(measure, "doc_id BIGINT, n_shingles BIGINT, content BIGINT") \
        .write.parquet(f"file://{measured}")
    sizes = spark.read.parquet(f"file://{measured}")

    def keep(target: str, kind: type, least: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            written = 0
            for part, keys, numbers in merged_parts(batches, 1, kind):
                kept = np.full(len(keys), True) if least is None else numbers[:, 0] >= least
                if kept.any():
                    write_part(target, part, value=numbers[kept, 0], keys=keys[kept])
                    written += 1
            yield pa.RecordBatch.from_arrays([pa.array([written])], names=["written"])
        return run

    def store(runs: DataFrame, target: str, kind: type = np.uint32, least: int | None = None):
        """A sorted table that all tasks can look values up in, of any size."""
        written = (runs.repartition(parts, "part").sortWithinPartitions("part")
                   .mapInArrow(keep(target, kind, least), "written BIGINT").agg(F.sum("written")).first())
        return spark.sparkContext.broadcast(
            SortedShards(target, value=np.int64).expect(written[0] or 0))

    def id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = (column.to_numpy() for column in batch.columns)
            keys = mix(keys.view(np.uint64))
            order = np.argsort(keys)
            yield sorted_runs(hash_parts(keys[order], parts), keys[order], ids[order], np.int64)

    # Looking the first copy up, instead of joining it, leaves no task with all copies of a text.
    copied = (sizes.where("n_shingles > 0").groupBy("content")
              .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    copies = store(copied.select("content", "first_id").mapInArrow(id_runs, RUN_SCHEMA),
                   copy_folder, np.int64)

    def distinct_sets(batch: pa.RecordBatch):
        """Ids and shingle sets of a batch's documents, without copies of others."""
        for block in text_blocks(batch.column(1)):
            ids = batch.column(0).slice(block.rows.start, len(block)).to_numpy()
            shingles, edges = shingle_sets(block)
            original = copies.value.values("value", mix(set_hashes(shingles, edges)), ids) == ids
            size = np.diff(edges)
            wanted = np.repeat(original, size)
            yield ids[original], shingles[wanted], np.concatenate([[0], np.cumsum(size[original])])

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles for _, shingles, _ in distinct_sets(batch)]
            if found:
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                yield sorted_runs(hash_parts(keys, parts), keys, counts)

    counts = store(texts.mapInArrow(count_shingles, RUN_SCHEMA), count_folder, least=2)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = TaskContext.get().partitionId() * 10_000
        for batch in batches:
            ids, sets, keys = [], [], []
            for block_ids, shingles, edges in distinct_sets(batch):
                documents = counts.value.values("value", shingles, 1)
                for name, a, b in zip(block_ids, edges[:-1], edges[1:]):
                    if b > a and len(found := index_keys(shingles[a:b], documents[a:b],
                                                           frequent_from)):
                        ids.append(name)
                        sets.append(shingles[a:b])
                        keys.append(found)
            if ids:
                write_part(set_folder, file, ids=np.array(ids, np.int64), shingles=np.concatenate(sets),
                           edges=np.concatenate([[0], np.cumsum(list(map(len, sets)))]))
                places = np.repeat(np.arange(len(ids)), list(map(len, keys)))
                flat = np.concatenate(keys)
                order = np.argsort(flat)
                yield sorted_runs(hash_parts(flat[order], parts), flat[order],
                                  (file << ROW_BITS) + places[order], np.uint64)
            file += 1

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, groups = StoredSets(set_folder), Groups()
        compared: set[tuple[int, int]] = set()
        for _, keys, places in gathered_parts(batches, 1, np.uint64):
            edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            ends = np.append(edges[1:], len(keys))
            links = []
            for a, b in zip(edges[ends - edges > 1], ends[ends - edges > 1]):
                here = places[a:b, 0].tolist()
                ids = list(map(stored.id, here))
                # Most keys bring the same documents together again and again.
                if len(set(map(groups.top, ids))) == 1:
                    continue
                if len(ids) == 2:
                    if tuple(ids) in compared:
                        continue
                    compared.add(tuple(ids))
                links += joining_links(ids, list(map(stored.shingles, here)), groups)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*links)],
                                                 names=["src", "dst"])

    links = (texts.mapInArrow(index, RUN_SCHEMA).repartition(parts, "part")
             .sortWithinPartitions("part").mapInArrow(verify, "src BIGINT, dst BIGINT"))
    linked = connected_components(links).select("node", "component")
    groups = store(linked.mapInArrow(id_runs, RUN_SCHEMA), group_folder, np.int64)

    def name_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, content = batch.column(0).to_numpy(), batch.column(2).to_numpy().view(np.uint64)
            first = copies.value.values("value", mix(content), ids)
            component = groups.value.values("value", mix(first.view(np.uint64)), first)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(component)],
                                             names=["doc_id", "n_shingles", "component_id"])

    return sizes.mapInArrow(name_groups, "doc_id BIGINT, n_shingles BIGINT, component_id BIGINT")
