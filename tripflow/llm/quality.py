"""Quality scores from supervised subword embeddings.

Every word and every character n-gram of a text is hashed to a row of an
embedding table; the text is the average of its rows, and a softmax layer
turns that average into probabilities.  Table and layer are learned together
from labelled texts by stochastic gradient descent in numpy.

Averaging and the softmax's inner part are linear, so for scoring the trained
table shrinks to one number per feature.  The model is fitted on a bounded
sample of labelled texts (``per_class``) by one task.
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

NGRAM = 3
BITS = 16
DIMENSIONS = 8
PER_CLASS = 2000
EPOCHS = 10
BATCH = 64
RATE = 0.5
REPEATED = np.uint64(0x0123456789ABCDEF)


@dataclass
class QualityModel:
    margins: np.ndarray      # what each feature's embedding adds to the margin of label 1
    intercept: float

    def scores(self, block: TextBlock) -> np.ndarray:
        """Probability of label 1 for every document of a block."""
        features, owner = subword_features(block)
        total = np.bincount(owner, weights=self.margins[features], minlength=len(block))
        count = np.maximum(np.bincount(owner, minlength=len(block)), 1)
        return 1 / (1 + np.exp(-np.clip(total / count + self.intercept, -500, 500)))


def subword_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words and character n-grams, repeats included, and their documents.

    A word that equals one of the two before it is read as one common word
    that stands for repetition.
    """
    first, last, edges = block.words()
    words = block.hashes(first, last)
    hashed = words * np.uint64(5)
    for back in (1, 2):
        hashed[back:][words[back:] == words[:-back]] = REPEATED
    grams, owner = character_ngrams(block, NGRAM)
    word_owner = np.repeat(np.arange(len(block)), np.diff(edges))
    return buckets(np.concatenate([hashed, grams]), BITS), np.concatenate([word_owner, owner])


def fit(features: list[np.ndarray], labels: np.ndarray, share: float) -> QualityModel:
    """Learn embeddings and softmax layer; ``share`` of all labelled texts have label 1."""
    size = 1 << BITS
    draw = np.random.default_rng(11)
    table = draw.uniform(-1, 1, (DIMENSIONS, size)) / DIMENSIONS
    layer = np.zeros((2, DIMENSIONS))
    bias = np.zeros(2)
    # Repeats within a text become weights, so each text lists a feature once.
    texts = []
    for feature in features:
        rows, counts = np.unique(feature, return_counts=True)
        texts.append((rows, counts / max(1, counts.sum())))
    steps = EPOCHS * -(-len(texts) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(texts))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            rate = RATE * (1 - step / steps)
            step += 1
            rows = np.concatenate([texts[i][0] for i in batch])
            weight = np.concatenate([texts[i][1] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(texts[i][0]) for i in batch])
            means = np.stack([np.bincount(owner, weights=part[rows] * weight, minlength=len(batch))
                              for part in table], axis=1)
            logits = means @ layer.T + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            back = error @ layer
            layer -= rate * error.T @ means
            bias -= rate * error.mean(axis=0)
            for part, slope in zip(table, back.T):
                part -= rate * np.bincount(rows, weights=slope[owner] * weight, minlength=size)
    sampled = labels.mean()
    intercept = (bias[1] - bias[0] + np.log(share / (1 - share))
                 - np.log(sampled / (1 - sampled)))
    return QualityModel(((layer[1] - layer[0]) @ table).astype(np.float32), float(intercept))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality",
          per_class: int = PER_CLASS) -> QualityModel:
    """Fit on texts with a 0/1 label; about ``per_class`` texts of each label are used.

    ``labels`` holds document ids and labels; null labels are left out.  With
    one label or none to learn from, every text scores 1 if that label is 1,
    else 0.
    """
    sample, sizes = labelled_texts(docs, labels, (F.col(label_column) > 0).cast("int"), per_class,
                                   id_column, text_column)
    if len(sizes) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), 30.0 if sizes.get(1) else -30.0)
    share = sizes[1] / (sizes[0] + sizes[1])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            known += batch.column(1).to_pylist()
            for block in text_blocks(batch.column(0)):
                features, owner = subword_features(block)
                order = np.argsort(owner, kind="stable")
                edges = np.searchsorted(owner[order], np.arange(1, len(block)))
                texts += np.split(features[order].astype(np.int32), edges)
        model = fit(texts, np.array(known), share)
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.margins.tobytes()], pa.binary()), pa.array([model.intercept])],
            names=["margins", "intercept"])

    row = sample.repartition(1).mapInArrow(learn, "margins BINARY, intercept DOUBLE").first()
    return QualityModel(np.frombuffer(row.margins, np.float32), row.intercept)
