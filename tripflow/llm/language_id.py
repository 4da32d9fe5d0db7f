"""Language identification: known words first, shorter and shorter character n-grams after.

Every word seen at least twice in the training texts has a log frequency in
each language.  A word of a new text is scored by those; an unseen word falls
back to its four-character runs, then to runs of three, two and one, stopping
at the first length of which it holds a known run.  A text goes to the
language with the highest total, and the score is that language's share when
the totals are turned into probabilities.

The model is counted from a bounded sample of texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.samples import labelled_texts
from tripflow.llm.text_blocks import TextBlock, text_blocks

PER_LANGUAGE = 1500
LONGEST_RUN = 4
LEAST_COUNT = 2
UNKNOWN = "und"


def word_runs(block: TextBlock, first: np.ndarray, last: np.ndarray,
              n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` characters inside the given words, and the word of each."""
    at = block.characters()
    from_char, to_char = np.searchsorted(at, first), np.searchsorted(at, last)
    runs = np.maximum(to_char - from_char - n + 1, 0)
    word = np.repeat(np.arange(len(first)), runs)
    start = np.arange(len(word)) - np.repeat(np.cumsum(runs) - runs, runs) + from_char[word]
    return block.hashes(at[start], at[start + n]), word


@dataclass
class LanguageModel:
    """Sorted hashes and log frequencies (one column per language) for words and for runs."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]   # 0: words, n: runs of n characters

    def _find(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the rows of those that are."""
        keys, _ = self.tables[size]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        row = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[row] == hashes
        return known, row[known]

    def predict(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Best language's number and its probability for every document of a block."""
        first, last, edges = block.words()
        owner = np.repeat(np.arange(len(block)), np.diff(edges))
        totals = np.zeros((len(block), len(self.languages)))
        known, rows = self._find(0, block.hashes(first, last))
        self._add(totals, owner[known], self.tables[0][1][rows])
        first, last, owner = first[~known], last[~known], owner[~known]
        for n in range(LONGEST_RUN, 0, -1):
            if not len(first):
                break
            hashes, word = word_runs(block, first, last, n)
            known, rows = self._find(n, hashes)
            word = word[known]
            count = np.bincount(word, minlength=len(first))
            self._add(totals, owner[word], self.tables[n][1][rows] / count[word, None])
            first, last, owner = first[count == 0], last[count == 0], owner[count == 0]
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = totals.argmax(axis=1)
        return best, odds[np.arange(len(block)), best] / odds.sum(axis=1)

    @staticmethod
    def _add(totals: np.ndarray, owner: np.ndarray, values: np.ndarray) -> None:
        for language in range(totals.shape[1]):
            totals[:, language] += np.bincount(owner, weights=values[:, language],
                                               minlength=len(totals))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "lang",
          per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Count words and character runs in about ``per_language`` texts of every language.

    ``labels`` holds document ids and language names; null names are left out.
    """
    sample, sizes = labelled_texts(docs, labels, F.col(label_column), per_language, id_column,
                                   text_column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for block in text_blocks(batch.column(0)):
                first, last, edges = block.words()
                owner = np.repeat(np.arange(len(block)), np.diff(edges))
                for size in range(LONGEST_RUN + 1):
                    hashes, word = ((block.hashes(first, last), np.arange(len(first))) if not size
                                    else word_runs(block, first, last, size))
                    spoken = names[block.rows][owner[word]]
                    for name in set(names[block.rows]):
                        keys, counts = np.unique(hashes[spoken == name], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(keys), pa.string()),
                             pa.array(np.full(len(keys), size, np.int32)),
                             pa.array(keys.view(np.int64)), pa.array(counts)],
                            names=["lang", "size", "hash", "n"])

    counted = (sample.mapInArrow(count, "lang STRING, size INT, hash BIGINT, n BIGINT")
               .groupBy("size", "hash", "lang").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= LEAST_COUNT).toArrow())
    languages = sorted(sizes)
    number = {name: i for i, name in enumerate(languages)}
    columns = [counted.column(c).to_numpy() for c in ("size", "hash", "n")]
    spoken = np.array([number[name] for name in counted.column("lang").to_pylist()], dtype=np.int64)
    tables = {}
    for size in range(LONGEST_RUN + 1):
        here = columns[0] == size
        keys, row = np.unique(columns[1][here].view(np.uint64), return_inverse=True)
        counts = np.full((len(keys), len(languages)), 0.5)
        counts[row, spoken[here]] += columns[2][here]
        tables[size] = keys, np.log(counts / np.maximum(counts.sum(axis=0), 1))
    return LanguageModel(languages, tables)


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``language`` and ``score``.

    A null text or one without any letter is ``und`` with score 0, and so is
    every text when the model has learned no language.
    """
    text = F.col(text_column).cast("string")
    picked = docs.select(F.col(id_column), text.alias("text"),
                         F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    schema = picked.select(id_column, F.lit("").alias("language"), F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            readable = batch.column(2).to_numpy(zero_copy_only=False)
            best = np.full(len(readable), len(names) - 1)
            score = np.zeros(len(readable))
            if len(names) > 1:
                for block in text_blocks(batch.column(1)):
                    best[block.rows], score[block.rows] = shared.value.predict(block)
            best[~readable], score[~readable] = len(names) - 1, 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                names=schema.names)

    return picked.mapInArrow(predict, schema)
