"""Remove lines that many documents repeat.

Lines are compared by a key: outer blanks stripped, A-Z lower-cased, hashed to
64 bits.  The (key, document, position) triples are range-partitioned by key and
a part of the documents, so a key that a third of all documents share is spread
over many tasks, and sorted by document and position within.  One pass over
each sorted partition then marks every document's first use of a key.  The marks
add up to how many documents use a key, and the keys of enough documents are
joined back to their lines.

What comes back per document is a compressed bitmap of the lines to keep, one
bit per line, never text; the texts are only read again to apply it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripflow.session import work_dir

BLANKS = " \t\n\x0b\x0c\r"
DOCUMENT_PARTS = 4096   # a key's documents are sorted in so many parts
COMMON = 1000           # keys of more than one in so many documents are sent to all tasks


def lines_of(text: Column) -> Column:
    """All lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What has to be equal for two lines to count as the same."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bitmaps for the documents that lose lines: ``doc_id`` and ``gone``.

    ``gone`` maps a block of 64 lines, counted from 0, to its lines that go, one bit
    each; blocks that lose nothing are left out.  A line goes when at least
    ``min_docs`` documents hold its key, repeats within one document counting
    once.  With ``keep_first`` the first such line, by document id and position,
    stays.  Blank lines always stay, and so do all lines of documents that are not
    listed, among them any without an id.  Exactly repeated rows count as one
    document.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "lines")
    part = ["key", "part"]
    in_order = Window.partitionBy(*part).orderBy("doc_id", "pos")
    (docs.where(F.col(id_column).isNotNull())
     .select(F.col(id_column).alias("doc_id"), F.posexplode(lines_of(F.col(text_column))))
     .select("doc_id", F.col("pos").cast("bigint").alias("pos"), line_key(F.col("col")).alias("key"))
     .where("key != ''")
     .select(F.xxhash64("key").alias("key"), F.pmod(F.xxhash64("doc_id"), F.lit(DOCUMENT_PARTS)).alias("part"),
             "doc_id", "pos")
     .repartitionByRange(*part)
     .withColumn("first", ~F.lag("doc_id").over(in_order).eqNullSafe(F.col("doc_id")))
     .select("key", "doc_id", "pos", "first").write.parquet(folder))
    lines = spark.read.parquet(folder)
    # A task holds nearly all parts of its keys, so the counts are small before they move.
    shared = (lines.where("first").groupBy("key")
              .agg(F.count(F.lit(1)).alias("docs"), F.min(F.struct("doc_id", "pos")).alias("first_line"))
              .where(F.col("docs") >= min_docs))
    # Documents have a bounded number of different lines on average, so few keys are this common.
    common = F.col("docs") > docs.count() / COMMON
    everywhere = F.broadcast(shared.where(common))
    others = lines.join(F.broadcast(everywhere.select("key")), "key", "left_anti")
    dropped = lines.join(everywhere, "key").unionAll(others.join(shared.where(~common), "key"))
    if keep_first:
        dropped = dropped.where(F.struct("doc_id", "pos") != F.col("first_line"))
    blocks = (dropped.groupBy("doc_id", F.expr("pos div 64").alias("block"))
              .agg(F.bit_or(F.expr("shiftleft(1L, CAST(pos % 64 AS INT))")).alias("bits")))
    return blocks.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("gone"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Apply ``keep_bitmaps`` to the documents they were made from.

    Returns every row: ``document`` with all its columns as they were,
    ``kept_text`` (the lines that stay, joined by line breaks), ``n_lines``
    before and ``n_dropped``.
    """
    whole = docs.select(F.struct("*").alias("document"))
    # The bitmaps are small beside the texts and unique by document: hash them, sort nothing.
    joined = whole.join(bitmaps.hint("shuffle_hash"),
                        F.col(f"document.`{id_column}`") == F.col("doc_id"), "left")
    split = joined.select("document", lines_of(F.col(f"document.`{text_column}`")).alias("lines"), F.expr(
        "transform(sequence(0L, array_max(map_keys(gone))), b -> ~coalesce(gone[b], 0L))").alias("keep"))
    stays = "coalesce(shiftright(get(keep, i div 64), i % 64) & 1L, 1L) = 1L"
    kept = split.select("document", F.size("lines").cast("bigint").alias("n_lines"),
                        F.when(F.col("keep").isNull(), F.col("lines"))
                        .otherwise(F.expr(f"filter(lines, (line, i) -> {stays})")).alias("kept"))
    return kept.select("document", F.array_join("kept", "\n").alias("kept_text"), "n_lines",
                       (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
