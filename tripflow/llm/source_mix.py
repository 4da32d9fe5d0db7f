"""Mix documents of several sources to target weights.

Each source's words form one stream: its documents follow each other in an order
given by a seeded hash, and the stream is cut into blocks of equal length.
A source's target is rounded to a number of blocks, which may pass the source
more than once.  A splitting tree then deals all blocks out to output shards:
at every node the numbers of blocks that go left are drawn from a multivariate
hypergeometric distribution, so every shard has its exact size, and its mix
differs from the whole's only as a random draw does.  Seeds depend on the node
alone, so any task can walk down to its own shards.  A shard's blocks are the next
ones of each source's permuted blocks, which no other shard draws, in shuffled
order.

Only one row per source comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripflow.session import work_dir

BLOCK_WORDS = 256           # shortest block of a source that has enough words
LEAST_BLOCKS = 64           # a smaller source is cut into shorter blocks
MOST_BLOCKS = 1 << 28       # of all sources; the distribution is defined below 10**9 draws
SHARD_WORDS = 1 << 26
RANGES = 4096               # of a source's hash order
WORD = "[^\\x20\\x09-\\x0D]+"


@dataclass
class Source:
    name: str | None
    size: int               # words
    target: float           # words that the mix should take
    block: int = 1          # words in a block
    blocks: int = 0
    drawn: int = 0          # blocks that the mix takes, repeats counted


def share_out(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Divide ``total`` by weight; what a source cannot take goes to the others.

    No source gets more than ``most`` times its size.
    """
    targets: dict = {}
    while open_sources := [s for s in sizes if s not in targets]:
        rate = (total - sum(targets.values())) / sum(weights[s] for s in open_sources)
        full = {s: most * sizes[s] for s in open_sources if rate * weights[s] > most * sizes[s]}
        targets |= full or {s: rate * weights[s] for s in open_sources}
    return targets


def plan_blocks(sizes: Mapping, targets: Mapping, most: int) -> list[Source]:
    """Cut every source into blocks and round its target to a number of them."""
    plan = []
    for name, size in sizes.items():
        source = Source(name, size, float(targets[name]))
        if size:
            source.block = max(min(BLOCK_WORDS, -(-size // LEAST_BLOCKS)),
                               -(-size * len(sizes) // MOST_BLOCKS))
            source.blocks = -(-size // source.block)
            source.drawn = min(round(targets[name] / size * source.blocks), most * source.blocks)
        plan.append(source)
    return plan


def shard_draws(quotas: np.ndarray, shards: int, first: int, last: int,
                seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For shards ``first`` up to ``last``: where each source's draws begin, and how many there are."""
    total = int(quotas.sum())

    def split(low: int, high: int, begin: np.ndarray, quota: np.ndarray):
        if high <= first or low >= last:
            return
        if high - low == 1:
            yield low, begin, quota
            return
        middle = (low + high) // 2
        room = middle * total // shards - low * total // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            quota, room, method="marginals")
        yield from split(low, middle, begin, left)
        yield from split(middle, high, begin + left, quota - left)

    yield from split(0, shards, np.zeros_like(quotas), quotas)


def _stride(blocks: int, seed: int) -> tuple[int, int]:
    """A step without common factor and a start, which visit all blocks in another order."""
    rng = np.random.default_rng([seed, blocks])
    step = int(rng.integers(1, blocks + 1))
    while np.gcd(step, blocks) != 1:
        step = step % blocks + 1
    return step, int(rng.integers(blocks))


def _drawn_blocks(docs: DataFrame, plan: list[Source], shard_words: int, seed: int) -> DataFrame:
    """``number`` of the source, ``block``, ``shard`` and ``place`` of every block that is drawn."""
    spark = docs.sparkSession
    words = sum(source.drawn * source.block for source in plan)
    shards = max(1, min(-(-words // shard_words), sum(source.drawn for source in plan)))
    shared = spark.sparkContext.broadcast(plan)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        quotas = np.array([source.drawn for source in plan], np.int64)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if not len(ids):
                continue
            for shard, begin, count in shard_draws(quotas, shards, ids[0], ids[-1] + 1, seed):
                number = np.repeat(np.arange(len(plan)), count)
                block = [np.zeros(0, np.int64)]
                for i in np.flatnonzero(count):
                    turn = np.arange(begin[i], begin[i] + count[i])
                    # Every pass over a source has an order of its own.
                    for again in np.unique(turn // plan[i].blocks):
                        own = turn[turn // plan[i].blocks == again] % plan[i].blocks
                        step, start = _stride(plan[i].blocks, seed + int(again))
                        block.append((own * step + start) % plan[i].blocks)
                place = np.random.default_rng([seed, shard]).permutation(len(number))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), pa.array(np.concatenate(block)),
                     pa.array(np.full(len(number), shard)), pa.array(place)],
                    names=["number", "block", "shard", "place"])

    return spark.range(shards).mapInArrow(
        draw, "number BIGINT, block BIGINT, shard BIGINT, place BIGINT")


def measure(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
            text_column: str = "text") -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every document, stored for several readings."""
    folder = work_dir(docs.sparkSession, "document-sizes")
    docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
                F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0))
                .cast("bigint").alias("size")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def source_sizes(sized: DataFrame) -> dict:
    """Words of each source, by code point order of the names, null last."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    return {r.source: r.size for r in sorted(rows, key=lambda r: (r.source is None, r.source or ""))}


def mix_sources(sized: DataFrame, weights: Mapping, share: float = 1.0, most: int = 2,
                shard_words: int = SHARD_WORDS, seed: int = 7) -> tuple[DataFrame, list[Source]]:
    """Draw a mix of ``share`` times all words from the documents that ``measure`` returned.

    ``weights`` has a number above 0 for every source, null included.  No word
    is drawn more than ``most`` times, which must be at least ``share``.

    Returns the mix and the plan of its sources.  The mix has a row for every
    piece of a document: ``shard``, ``place`` of its block in the shard,
    ``doc_id``, ``first`` word counted from 0, and ``words``.  The same
    documents give the same mix.  Documents without words, null texts among
    them, are never drawn; repeated rows are documents of their own.
    """
    sizes = source_sizes(sized)
    targets = share_out(sizes, weights, share * sum(sizes.values()), most)
    plan = plan_blocks(sizes, targets, most)
    numbers = sized.sparkSession.createDataFrame(
        [(source.name, i, source.block) for i, source in enumerate(plan)],
        "source STRING, number BIGINT, length BIGINT")

    # Where each document begins in its source's stream: sums within ranges of the hash
    # order, then over the ranges, so that no task has to order a whole source.
    hashed = sized.where("size > 0").withColumn("order", F.xxhash64("doc_id", F.lit(seed))) \
        .withColumn("range", F.shiftrightunsigned("order", 52))
    inside = Window.partitionBy("source", "range").orderBy("order", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranges = hashed.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("range").alias("at"),
        F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = (hashed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
              .select("doc_id", "source", "size", (F.col("before") + F.col("inside")).alias("begin"))
              .join(numbers.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))))
    pieces = placed.select("doc_id", "number", "begin", "size", "length", F.explode(F.expr(
        "sequence(begin div length, (begin + size - 1) div length)")).alias("block"))
    first = F.greatest(F.col("begin"), F.col("block") * F.col("length"))
    last = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * F.col("length"))
    mix = (pieces.select("doc_id", "number", "block", (first - F.col("begin")).alias("first"),
                         (last - first).alias("words"))
           .join(_drawn_blocks(sized, plan, shard_words, seed), ["number", "block"])
           .select("shard", "place", "doc_id", "first", "words"))
    return mix, plan


def mixed_texts(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """The mix as text: ``shard``, ``place``, ``doc_id``, ``first`` and the piece's ``text``.

    Each shard is one partition in its shuffled order, ready to be written.  Words
    are joined by single spaces.  Document ids have to be unique.
    """
    words = F.regexp_extract_all(F.col(text_column), F.lit(f"({WORD})"))
    return (docs.select(F.col(id_column).alias("doc_id"), words.alias("all")).join(mix, "doc_id")
            .select("shard", "place", "doc_id", "first", F.expr(
                "array_join(slice(all, CAST(first AS INT) + 1, CAST(words AS INT)), ' ')").alias("text"))
            .repartition("shard").sortWithinPartitions("shard", "place", "doc_id", "first"))
