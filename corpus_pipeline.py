"""Turn raw documents into token ids for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame.  All but the last return the columns
of the documents they were given.  Between stages the rows are written as
Parquet, so a lost executor costs at most one stage and no plan grows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, decontamination, line_dedup, shingle_join, toxicity
from tripflow.llm.jobs import VOCABULARY
from tripflow.llm.scoring import score_documents
from tripflow.session import work_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``, which are hashed so that no text is sorted."""
    return docs.join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti") \
        .select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on all labels, rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scores = score_documents(docs, toxicity.train(docs, labels))
    return _without(docs, scores.where(F.col("score") >= toxicity.THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep only the first of all lines that at least ten documents share.

    A document that is left without any text held nothing of its own and goes;
    documents that were empty before stay.
    """
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs, keep_first=True))
    emptied = (F.col("n_dropped") > 0) & (F.btrim("kept_text", F.lit(line_dedup.BLANKS)) == "")
    shorter = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("document.text"))
    texts = {"text": shorter}
    if "n_chars" in docs.columns:
        texts["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("kept_text")) \
            .otherwise(F.col("document.n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.where(~emptied).select(*[texts.get(c, F.col(f"document.`{c}`")).alias(c)
                                         for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id from every group of near duplicates."""
    groups = shingle_join.linked_groups(docs)
    return _without(docs, groups.where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontamination.find_leaks(docs, benchmark))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of every document that is left."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.encode_documents(docs, bpe.Tokenizer(bpe.read_ranks(path))).withColumn(
        "n_tokens", F.expr("octet_length(ids) div 4"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
