"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its hashed character n-grams.  Each n-gram's presence is
scaled by its naive Bayes log-count ratio, the log of how much more often
toxic training texts hold it than others, and a logistic regression learns
weights over the scaled features.  Words that only occur in toxic texts thus
start with a strong voice, and a single one can decide about a long text.

The model is fitted on a bounded sample of labelled texts (``per_class``) by
one task and holds one number per feature, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.samples import labelled_texts
from tripflow.llm.subwords import buckets, character_ngrams
from tripflow.llm.text_blocks import TextBlock, text_blocks

NGRAM = 5
BITS = 18
PER_CLASS = 3000
EPOCHS = 12
BATCH = 128
SMALLEST = 1e-3
THRESHOLD = 0.3   # a missed toxic text costs more than a lost clean one


@dataclass
class ToxicityModel:
    weights: np.ndarray      # log-count ratio times learned weight, per feature
    intercept: float

    def scores(self, block: TextBlock) -> np.ndarray:
        """Probability of toxicity for every document of a block."""
        features, owner = present_features(block, self.weights != 0)
        total = np.bincount(owner, weights=self.weights[features], minlength=len(block))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -500, 500)))


def present_features(block: TextBlock, used: np.ndarray | None = None):
    """The distinct features of every document, and the document of each."""
    hashed, owner = character_ngrams(block, NGRAM)
    features = buckets(hashed, BITS)
    if used is not None:
        wanted = used[features]
        features, owner = features[wanted], owner[wanted]
    pairs = np.unique(owner << BITS | features)
    return pairs & ((1 << BITS) - 1), pairs >> BITS


def fit(features: list[np.ndarray], labels: np.ndarray, share: float) -> ToxicityModel:
    """Fit on the feature sets of labelled texts; ``share`` of all labelled texts are toxic."""
    size = 1 << BITS
    toxic = labels > 0
    counts = [np.bincount(np.concatenate([f for f, t in zip(features, toxic) if t == side]
                                         or [np.zeros(0, np.int64)]), minlength=size) + 1.0
              for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    # Features of one text tell nothing about the next.
    ratio[counts[0] + counts[1] < 5] = 0
    weights, squares, intercept = np.zeros(size), np.full(size, 1e-8), 0.0
    draw = np.random.default_rng(7)
    for _ in range(EPOCHS):
        order = draw.permutation(len(features))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            lengths = [len(features[i]) for i in batch]
            index = np.concatenate([features[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), lengths)
            total = np.bincount(owner, weights=(weights * ratio)[index], minlength=len(batch))
            error = 1 / (1 + np.exp(-np.clip(total + intercept, -500, 500))) - toxic[batch]
            slope = np.bincount(index, weights=error[owner], minlength=size) * ratio / len(batch)
            slope += 1e-5 * weights
            squares += slope * slope
            weights -= 0.1 * slope / np.sqrt(squares)
            intercept -= 0.1 * error.mean()
    # The sample holds both classes alike, the corpus does not.
    sampled = toxic.mean()
    intercept += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    weights = weights * ratio
    weights[np.abs(weights) < SMALLEST] = 0     # features that are not worth looking up
    return ToxicityModel(weights.astype(np.float32), float(intercept))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic",
          per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on texts with a 0/1 label; about ``per_class`` texts of each label are used.

    ``labels`` holds document ids and labels; null labels are left out.  With
    one label or none to learn from, every text scores 1 if that label is 1,
    else 0.
    """
    sample, sizes = labelled_texts(docs, labels, (F.col(label_column) > 0).cast("int"), per_class,
                                   id_column, text_column)
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 30.0 if sizes.get(1) else -30.0)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                features, owner = present_features(block)
                edges = np.searchsorted(owner, np.arange(len(block) + 1))
                sets = pa.ListArray.from_arrays(edges.astype(np.int32), features.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [sets, batch.column(1)[block.rows.start:block.rows.stop]],
                    names=["features", "label"])

    share = sizes[1] / (sizes[0] + sizes[1])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, labels = [], []
        for batch in batches:
            sets += [row.values.to_numpy() for row in batch.column(0)]
            labels += batch.column(1).to_pylist()
        model = fit(sets, np.array(labels), share)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.intercept])],
            names=["weights", "intercept"])

    row = (sample.mapInArrow(extract, "features ARRAY<INT>, label INT").repartition(1)
           .mapInArrow(learn, "weights BINARY, intercept DOUBLE").first())
    return ToxicityModel(np.frombuffer(row.weights, np.float32), row.intercept)
