"""Score texts with an interpolated modified Kneser-Ney bigram model.

Spark counts the training texts in three passes: words, then pairs of
neighbouring words, then for each word how many pairs it begins (with one, two,
three, four and more occurrences) and how many it ends.  Each result is a
sorted table in a shared folder (see ``sorted_shards``), which scoring workers
map into memory, so the model may be larger than any worker.  Words are split
over parts by their hash.  Pairs are split by the share of all training tokens
that lie before them, so a word that begins a third of all pairs is spread over
a third of the parts.

Every text ends with an end mark, which counts as a token and is also what the
first word follows.  Probabilities of all known words and one unknown word sum
to one after any word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.sorted_shards import (RUN_SCHEMA, SortedShards, counted_runs, merged_parts,
                                        mounted_path, sorted_runs, write_part)
from tripflow.llm.text_blocks import TextBlock, text_blocks
from tripflow.session import work_dir

END = np.uint64(0)     # hash of the end mark
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
NEIGHBOURS = 6         # pairs a word begins, by occurrences 1, 2, 3, 4, 5+; pairs it ends
SCORING_BLOCK = 4 << 20


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end mark after each text, and where each text begins."""
    first, last, edges = block.words()
    hashed = np.insert(block.hashes(first, last), edges[1:], END)
    return hashed, edges + np.arange(len(edges))


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, given how many are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = map(float, counts)
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
        if (found[1:] > 0).all() and (found[1:] < [1, 2, 3]).all():
            return found
    return np.array([0, 0.5, 1.0, 1.5])   # too little text to estimate them


class JoinedWords:
    """Words by hash, with the neighbour counts that are stored by the words' numbers."""

    def __init__(self, words: SortedShards, near: SortedShards):
        self.words, self.near, self.find = words, near, words.find

    def __len__(self) -> int:
        return len(self.words)

    def take(self, name: str, rows: np.ndarray) -> np.ndarray:
        return (self.near if name in self.near.columns else self.words).take(name, rows)


@dataclass
class LanguageModel:
    words: JoinedWords         # by hash: count, neighbours
    pairs: SortedShards        # by number of first and second word: count
    total: int                 # training tokens
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    endings: int               # different pairs
    spare: float               # probability that pair endings leave for unknown words

    def _neighbours(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([self.words.take(f"n{i}", rows) for i in range(NEIGHBOURS)], axis=1)

    def scores(self, block: TextBlock) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, log10 probability by add-one unigrams and by the model."""
        hashed, edges = tokens(block)
        distinct, word = np.unique(hashed, return_inverse=True)
        found = self.words.find(distinct)
        known = found >= 0
        count = np.zeros(len(distinct), np.int64)
        count[known] = self.words.take("count", found[known])
        base = np.log10((count + 1) / (self.total + len(self.words) + 1))

        # Chance of each word after any word, and what is left for it to other words before.
        single = np.full(len(distinct), self.spare / (len(self.words) + 1))
        left = np.ones(len(distinct))
        near = self._neighbours(found[known]).astype(np.float64)
        ends = near[:, 5]
        if self.endings:
            taken = self.word_discounts[np.minimum(ends, 3).astype(np.int64)]
            single[known] += (ends - taken) / self.endings
            begins = np.stack([near[:, 0], near[:, 1], near[:, 2:5].sum(axis=1)], axis=1)
            left[known] = begins @ self.pair_discounts[1:] / count[known]

        before = np.append(np.searchsorted(distinct, END), word[:-1])   # the first follows an end
        seen = known[before] & known[word]
        keys = (found[before[seen]].astype(np.uint64) << _HALF) | found[word[seen]].astype(np.uint64)
        keys, pair = np.unique(keys, return_inverse=True)
        rows = self.pairs.find(keys)
        times = np.zeros(len(keys))
        times[rows >= 0] = self.pairs.take("count", rows[rows >= 0])
        times -= self.pair_discounts[np.minimum(times, 3).astype(np.int64)]
        chance = left[before] * single[word]
        chance[seen] += times[pair] / count[before[seen]]
        add = np.add.reduceat
        return (np.diff(edges), add(known[word].astype(np.int64), edges[:-1]),
                add(base[word], edges[:-1]), add(np.log10(chance), edges[:-1]))


def _write(runs: DataFrame, parts: int, folder: str, width: int, finish, schema: str) -> DataFrame:
    """Merge sorted runs part by part and let ``finish`` write each and report on it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        for part, keys, numbers in merged_parts(batches, width):
            yield from finish(folder, part, keys, numbers)

    return runs.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(run, schema)


def train(docs: DataFrame, text_column: str = "text", folder: str | None = None) -> LanguageModel:
    """Count all texts and return the model, whose tables lie in ``folder``.

    The folder must be new and mounted on all machines; by default it lies
    below the session's checkpoint folder.  Null texts count as empty.  A model
    of no texts gives every token probability 1.
    """
    spark = docs.sparkSession
    folder = mounted_path(folder or work_dir(spark, "language-model"))
    word_folder, pair_folder, near_folder = (os.path.join(folder, name)
                                             for name in ("words", "pairs", "neighbours"))
    for name in (word_folder, pair_folder, near_folder):
        os.makedirs(name)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(text_column).cast("string").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens(block)[0], return_counts=True)
                     for block in text_blocks(batch.column(0))]
            if found:
                yield counted_runs(found, parts)

    def keep_words(folder, part, keys, numbers):
        # Occurrences of earlier words of the part tell where a word's pairs go.
        counts = numbers[:, 0]
        write_part(folder, part, before=np.cumsum(counts) - counts, count=counts, keys=keys)
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([int(counts.sum())])],
                                         names=["part", "n"])

    sums = _write(texts.mapInArrow(count_words, RUN_SCHEMA), parts, word_folder, 1, keep_words,
                  "part BIGINT, n BIGINT").toPandas().sort_values("part").n.to_numpy(np.int64)
    words = SortedShards(word_folder, count=np.int64, before=np.int64).expect(len(sums))
    near_columns = {f"n{i}": np.uint32 for i in range(NEIGHBOURS)}
    total = int(sums.sum())
    if not total:
        return LanguageModel(JoinedWords(words, SortedShards(near_folder, **near_columns)),
                             SortedShards(pair_folder, count=np.int64), 0,
                             discounts(np.zeros(4)), discounts(np.zeros(4)), 0, 1.0)
    if len(words) > 1 << 32:
        raise ValueError("more than 2**32 different words")
    earlier = np.cumsum(sums) - sums
    shared = spark.sparkContext.broadcast((words, earlier))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, earlier = shared.value
        for batch in batches:
            found = []
            for block in text_blocks(batch.column(0)):
                distinct, word = np.unique(tokens(block)[0], return_inverse=True)
                number = words.find(distinct).astype(np.uint64)
                second = number[word]
                first = np.append(number[np.searchsorted(distinct, END)], second[:-1])
                found.append(np.unique(first << _HALF | second, return_counts=True))
            if found:
                keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                counts = np.bincount(at, weights=np.concatenate([n for _, n in found]))
                first, owner = np.unique(keys >> _HALF, return_inverse=True)
                first = first.astype(np.int64)
                before = words.take("before", first) + earlier[
                    np.searchsorted(words.starts, first, side="right") - 1]
                inside = words.take("count", first)[owner] * ((keys & _LOW) / len(words))
                part = np.minimum((before[owner] + inside) * parts / total, parts - 1)
                yield sorted_runs(part.astype(np.int64), keys, counts)

    def spread(number: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        part = number.astype(np.uint64) * np.uint64(parts) // np.uint64(len(words))
        return sorted_runs(part, number.astype(np.uint64), values)

    def keep_pairs(folder, part, keys, numbers):
        counts = numbers[:, 0]
        write_part(folder, part, count=counts, keys=keys)
        first, owner = np.unique(keys >> _HALF, return_inverse=True)
        begins = np.zeros((len(first), NEIGHBOURS), np.int64)
        for times in range(1, 6):
            here = counts == times if times < 5 else counts >= times
            begins[:, times - 1] = np.bincount(owner[here], minlength=len(first))
        yield spread(first, begins)
        last, counts = np.unique(keys & _LOW, return_counts=True)
        ends = np.zeros((len(last), NEIGHBOURS), np.int64)
        ends[:, 5] = counts
        yield spread(last, ends)

    def keep_neighbours(folder, part, keys, numbers):
        write_part(folder, part, keys=keys,
                   **{f"n{i}": numbers[:, i].astype(np.uint32) for i in range(NEIGHBOURS)})
        ends = numbers[:, 5]
        report = [*numbers.sum(axis=0), *[(ends == i).sum() for i in (1, 2, 3, 4)]]
        yield pa.RecordBatch.from_arrays([pa.array([[int(x) for x in report]])], names=["sums"])

    near = _write(texts.mapInArrow(count_pairs, RUN_SCHEMA), parts, pair_folder, 1, keep_pairs,
                  RUN_SCHEMA)
    reports = _write(near, parts, near_folder, NEIGHBOURS, keep_neighbours,
                     "sums ARRAY<BIGINT>").collect()
    sums = np.sum([r.sums for r in reports], axis=0)
    endings, word_discounts = int(sums[5]), discounts(sums[6:10])
    several = len(words) - sums[6] - sums[7]
    spare = float(word_discounts[1:] @ [sums[6], sums[7], several]) / endings
    return LanguageModel(
        JoinedWords(words, SortedShards(near_folder, **near_columns)),
        SortedShards(pair_folder, count=np.int64), total, discounts(sums[:4]), word_discounts,
        endings, spare)


def score_documents(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document with the log10 probability of its whole text.

    Columns: the id, ``n_tokens`` (with the end mark), ``n_known``,
    ``base_score`` (add-one unigrams), ``score`` (the model) and
    ``perplexity``.  Null and empty texts consist of the end mark.
    """
    picked = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    schema = picked.select(id_column, *[F.lit(kind).alias(name) for name, kind in (
        ("n_tokens", 0), ("n_known", 0), ("base_score", 0.0), ("score", 0.0))]) \
        .withColumns({name: F.lit(0).cast("bigint") for name in ("n_tokens", "n_known")}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), SCORING_BLOCK):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, len(block)),
                     *map(pa.array, shared.value.scores(block))], names=schema.names)

    return picked.mapInArrow(score, schema).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
