"""Score whole texts with a model that every task holds."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text_blocks import TextBlock, text_blocks


class ScoringModel(Protocol):
    def scores(self, block: TextBlock) -> np.ndarray:
        """One number from 0 to 1 for every document of a block."""


def score_documents(docs: DataFrame, model: ScoringModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the model's probability of label 1.

    Null and empty texts get the score of a text without features.  Repeated
    rows are scored each by itself; other columns are left out.
    """
    picked = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    schema = picked.select(id_column, F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(block) for block in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]))],
                names=schema.names)

    return picked.mapInArrow(score, schema)
