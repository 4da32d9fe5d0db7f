"""Rank all documents for each of a set of queries by weighted term frequency.

Tasks cut their documents into blocks and give each a bit-sliced Bloom
signature: one bitmap over the block's documents for every bit of the
signature.  A term sets its bits once for being there, again for occurring
twice, and again for four times.  The bitmaps of a query's terms, each counted
with the term's weight, add up to a score that no document of the block can
exceed.  Documents are scored exactly unless that bound proves that they
cannot enter the query's best documents so far.  Each task returns its best,
and the best of those are the result.

Terms are runs of letters and digits in any language, A-Z lower-cased.
Queries come in blocks of bounded size, so tasks hold a bounded number of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripflow.llm.text_blocks import TextBlock, mix, text_blocks

ITEMS = 1000                    # queries that tasks hold at a time
DOCUMENT_BLOCK = 4 << 20        # bytes of text that share a signature
LEVELS = (1, 2, 4)              # occurrences that set bits of their own
WIDEST = 1 << 16                # bits of a signature; fuller ones only exclude less
_LOW = np.uint64(0xFFFFFFFF)

_SEPARATED = np.arange(256, dtype=np.uint8)
for _first, _last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    _SEPARATED[_first:_last + 1] = 32


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, and each document's first term (total last)."""
    own = TextBlock(_SEPARATED[block.raw], block.starts, block.rows)
    first, last, edges = own.words()
    return own.hashes(first, last), edges


def _gain(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Share of a term's weight, in millionths, that so many occurrences earn."""
    return 1_000_000_000 * times // (1000 * times + 20 * length)


class _Documents:
    """Terms of a block's documents with their counts, and the signature over them.

    ``vocabulary`` holds the terms that may be asked for.
    """

    def __init__(self, hashed: np.ndarray, edges: np.ndarray, corpus: tuple[int, int],
                 vocabulary: np.ndarray):
        n_docs, n_terms = corpus
        self.sizes = np.diff(edges)
        # Exact also where the product passes 64 bits.
        self.length = np.array([50 + 50 * int(n) * n_docs // n_terms for n in self.sizes], np.int64)
        self.distinct, number = np.unique(hashed, return_inverse=True)
        self.place = np.minimum(np.searchsorted(self.distinct, vocabulary), len(self.distinct) - 1)
        self.place[self.distinct[self.place] != vocabulary] = -1
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.keys, self.times = np.unique(owner * len(self.distinct) + number, return_counts=True)
        self.owner, number = np.divmod(self.keys, len(self.distinct))
        self.most = np.zeros(len(self.sizes), np.int64)
        np.maximum.at(self.most, self.owner, self.times)

        fullest = int(np.bincount(self.owner).max())
        self.width = min(WIDEST, 1 << (16 * fullest - 1).bit_length())
        bits = np.zeros((self.width, len(self.sizes)), dtype=bool)
        for level in LEVELS:
            often = self.times >= level
            for at in self._places(self.distinct[number[often]], level):
                bits[at, self.owner[often]] = True
        self.slices = np.packbits(bits, axis=1)

    def _places(self, terms: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        marks = mix(terms + np.uint64(level))
        last = np.uint64(self.width - 1)
        return (marks & last).astype(np.int64), (marks >> np.uint64(32) & last).astype(np.int64)

    def holding(self, terms: np.ndarray, level: int) -> np.ndarray:
        """For each term, a 1 for every document that may hold it so often."""
        one, other = self._places(terms, level)
        return np.unpackbits(self.slices[one] & self.slices[other], axis=1, count=len(self.sizes))

    def counts(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Exact occurrences of vocabulary terms, a row for each document."""
        there = np.flatnonzero(self.place[terms] >= 0)
        wanted = docs[:, None] * len(self.distinct) + self.place[terms[there]]
        row = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        out = np.zeros((len(docs), len(terms)), np.int64)
        out[:, there] = np.where(self.keys[row] == wanted, self.times[row], 0)
        return out


@dataclass
class Queries:
    """Some queries' terms with what the whole corpus says about them."""

    vocabulary: np.ndarray      # hashes of all their terms, ascending
    items: list[np.ndarray]     # each query's terms, as places in the vocabulary
    weights: np.ndarray         # of the vocabulary's terms
    corpus: tuple[int, int]     # documents with any term, all terms with repeats
    best: int                   # documents wanted for each query

    def _merge(self, found: list, item: int, docs: np.ndarray, block: _Documents,
               ids: np.ndarray) -> None:
        terms = self.items[item]
        gains = _gain(block.counts(docs, terms), block.length[docs, None])
        score = np.append(found[item][0], gains @ self.weights[terms])
        ids = np.append(found[item][1], ids[docs])
        first = np.lexsort((ids, -score))[:self.best]
        first = first[score[first] > 0]
        found[item] = score[first], ids[first]

    def search(self, found: list, hashed: np.ndarray, edges: np.ndarray, ids: np.ndarray) -> None:
        """Let a block's documents into ``found``, the best scores and ids of each query."""
        if not len(hashed):
            return
        block = _Documents(hashed, edges, self.corpus, self.vocabulary)
        reach = [_gain(np.int64(most), block.length) for most in (1, 3)] + [
            _gain(np.maximum(block.most, 1), block.length)]
        steps = [reach[0], np.maximum(reach[1] - reach[0], 0), np.maximum(reach[2] - reach[1], 0)]
        holding = [block.holding(self.vocabulary, level) for level in LEVELS]
        for item, terms in enumerate(self.items):
            bound = sum(step * (self.weights[terms] @ there[terms])
                        for step, there in zip(steps, holding))
            docs = self._open(found[item], bound, ids, np.arange(len(ids)))
            if len(docs) > self.best:
                # The most promising first: their exact scores exclude most of the others.
                docs = docs[np.argpartition(-bound[docs], self.best)]
                self._merge(found, item, docs[:self.best], block, ids)
                docs = self._open(found[item], bound, ids, docs[self.best:])
            if len(docs):
                self._merge(found, item, docs, block, ids)

    def _open(self, held: tuple[np.ndarray, np.ndarray], bound: np.ndarray, ids: np.ndarray,
              docs: np.ndarray) -> np.ndarray:
        """Those of ``docs`` that may still enter the best."""
        score, owner = held
        if len(score) < self.best:
            return docs[bound[docs] > 0]
        docs = docs[bound[docs] >= score[-1]]
        return docs[(bound[docs] > score[-1]) | (ids[docs] < owner[-1])]


def _blocks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for block in text_blocks(texts, DOCUMENT_BLOCK):
        yield block.rows, *_terms(block)


def _corpus_counts(texts: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """Documents that hold each term; under -2 those that hold any, under -1 all terms with repeats."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        docs, n_docs, n_terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, hashed, edges in _blocks(batch.column(0)):
                n_docs += int((np.diff(edges) > 0).sum())
                n_terms += len(hashed)
                at = np.minimum(np.searchsorted(vocabulary, hashed), len(vocabulary) - 1)
                known = vocabulary[at] == hashed
                owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[known]
                pairs = np.unique(owner * len(vocabulary) + at[known])
                docs += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        seen = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append([-2, -1], seen)), pa.array(np.append([n_docs, n_terms], docs[seen]))],
            names=["term", "n"])

    rows = texts.mapInArrow(count, "term BIGINT, n BIGINT").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in rows.collect()}


def _rank_for(docs: DataFrame, numbered: list[tuple[int, str]], best: int) -> DataFrame:
    hashed, edges = [np.zeros(0, np.uint64)], [0]
    for _, own, own_edges in _blocks(pa.array([text for _, text in numbered], pa.string())):
        edges.extend(own_edges[1:] + edges[-1])
        hashed.append(own)
    hashed = np.concatenate(hashed)
    vocabulary = np.unique(hashed)
    items = [np.searchsorted(vocabulary, np.unique(hashed[a:b])) for a, b in zip(edges, edges[1:])]
    counts = _corpus_counts(docs.select("text"), vocabulary) if len(vocabulary) else {}
    n_docs, n_terms = counts.get(-2, 0), counts.get(-1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(
        Queries(vocabulary, items, weights, (n_docs, n_terms), best))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.items]
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, hashed, edges in _blocks(batch.column(1)):
                queries.search(found, hashed, edges, ids[rows])
        for item, (score, ids) in enumerate(found):
            if len(score):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(score), item)), pa.array(ids), pa.array(score)],
                    names=["item", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").mapInArrow(
        search, "item BIGINT, doc_id BIGINT, score BIGINT")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 50, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id",
                   query_column: str = "text") -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Rare terms weigh more, repeats add ever less, and long documents need more
    of them.  Equal scores rank by ascending document id; documents that share
    no term with an item, or only terms that weigh nothing, are left out.
    Document ids are whole numbers.  Documents without an id count in the
    statistics only, repeated rows are documents of their own.  Items without
    text return nothing, and rows that repeat an item's id add their terms to it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                        F.col(text_column).cast("string").alias("text"))
    asked = items.select(F.col(item_column).alias("item_id"),
                         F.coalesce(F.col(query_column).cast("string"), F.lit("")).alias("text")) \
        .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    rows = asked.toLocalIterator()
    ranked = None
    while block := list(islice(rows, ITEMS)):
        numbered = [(i, row.text) for i, row in enumerate(block)]
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)],
                                      f"item BIGINT, item_id {asked.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        top = (_rank_for(texts, numbered, best).withColumn("rank", F.row_number().over(order))
               .where(F.col("rank") <= best)
               .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        ranked = top if ranked is None else ranked.union(top)
    if ranked is None:
        ranked = texts.join(asked, F.lit(False)).select(
            "item_id", F.lit(1).alias("rank"), "doc_id", F.lit(0).cast("bigint").alias("score"))
    return ranked
