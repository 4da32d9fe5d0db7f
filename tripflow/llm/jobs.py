"""Corpus jobs by name: each reads whole tables of a folder and returns its full result.

The operators in this package return texts, ids, spans and scores; where a
job's result is meant for comparing runs, it reduces them to digests here.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (bpe, decontamination, language_id, language_model, lexical_search,
                          line_dedup, quality, secret_scan, shingle_join, source_mix, toxicity)
from tripflow.llm.scoring import score_documents

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by the multilingual vocabulary and decode the ids again.

    Returns per document its number of tokens and digests of the packed ids
    and of the decoded bytes.  The vocabulary lies in the folder that
    ``TOKENIZER_DIR`` names.
    """
    tokenizer = bpe.Tokenizer(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    encoded = bpe.encode_documents(_table(spark, tables_dir, "documents"), tokenizer, decoded=True)
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each spelled kind, and where all of them are.

    ``spans`` lists ``kind:start:end`` of every find; ``base_sha256`` digests the
    same list without keys and tokens confirmed by their structure.
    """
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    kind = {name: f"filter(spans, s -> s.kind = '{name}')" for name in secret_scan.KINDS}
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = listed.format("filter(spans, s -> s.kind in ('assign', 'access', 'hex'))")
    return found.select(
        "doc_id",
        *[F.expr(f"CAST(size({kind[name]}) AS BIGINT)").alias(f"n_{name}")
          for name in ("assign", "access", "hex")],
        F.sha2(F.expr(base), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))


def line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines found in at least ten documents from all of them; digest what is left.

    Returns per document its lines before, how many went, and the digest of
    the remaining text.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.select("document.doc_id", "n_lines", "n_dropped",
                       F.sha2("kept_text", 256).alias("kept_sha256"))


def _held_out(parts: int, part: int) -> Column:
    """Documents set aside for testing a model, chosen by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity by a model that has not seen the held-out quarter's labels."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(~_held_out(4, 2)))
    return score_documents(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality by a model that has not seen the held-out third's labels."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality.train(docs, labels.where(~_held_out(3, 1)))
    return score_documents(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify every document's language, learning from all but the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train(docs, docs.where(~_held_out(4, 2)))
    return language_id.identify(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or with other values filled in."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"),
                                      _table(spark, tables_dir, "benchmark"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a model counted in all but the held-out seventh."""
    docs = _table(spark, tables_dir, "documents")
    model = language_model.train(docs.where(~_held_out(7, 2)))
    return language_model.score_documents(docs, model).select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are at least three quarters the same."""
    return shingle_join.linked_groups(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"),
                                         _table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources by weights of 3, 1 and 2 in turn into half as many words again as there are.

    Returns per document how many of its words the mix takes, beside its size,
    its source's size and its source's target.
    """
    sized = source_mix.measure(_table(spark, tables_dir, "documents"))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(source_mix.source_sizes(sized))}
    mix, plan = source_mix.mix_sources(sized, weights, share=1.5, most=2)
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    sources = spark.createDataFrame([(s.name, s.size, s.target) for s in plan],
                                    "of STRING, source_size BIGINT, target DOUBLE")
    return (sized.join(taken, "doc_id", "left")
            .join(sources, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))
