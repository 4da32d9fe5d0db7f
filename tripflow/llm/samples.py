"""Bounded, repeatable samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def labelled_texts(docs: DataFrame, labels: DataFrame, label: Column, per_class: int,
                   id_column: str = "doc_id",
                   text_column: str = "text") -> tuple[DataFrame, dict]:
    """Columns ``text`` and ``label`` for about ``per_class`` documents of every label.

    ``labels`` gives each document's label as ``label``; rows without one are
    left out, and labels with fewer documents are used whole.  Documents are
    chosen by the hash of their id, so a rerun after a lost executor gives the
    same ones.  The chosen ids are few by construction and are sent to the
    documents, whose texts stay where they are.  Also returns how many documents
    each label has; the labels themselves must be few.  Labels without a document
    tell nothing and do not count.
    """
    known = labels.select(F.col(id_column).alias("labelled_id"), label.alias("label")) \
        .where("label is not null")
    present = known.join(docs.select(F.col(id_column).alias("labelled_id")), "labelled_id", "left_semi")
    sizes = {r[0]: r[1] for r in present.groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64("labelled_id", F.lit("sample")), F.lit(_PARTS))
    keep = F.lit(False)
    for value, size in sizes.items():
        keep = keep | ((F.col("label") == F.lit(value))
                       & (part < int(_PARTS * min(1.0, per_class / size))))
    texts = docs.select(F.col(id_column).alias("labelled_id"),
                        F.col(text_column).cast("string").alias("text"))
    chosen = texts.join(F.broadcast(known.where(keep)), "labelled_id").select("text", "label")
    return chosen, sizes
