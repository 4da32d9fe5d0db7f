"""Find documents that contain benchmark items, also with other numbers, names or units.

Outer punctuation goes, and all letters are lower-cased.  Windows of eight such
words are hashed and joined, which finds copies in any spelling of capitals.
To find other numbers, units and names as well, both sides are also turned into
templates, where numbers, also spelled out, units after a number, and capitalised
words are typed placeholders.  Placeholders make unrelated texts look alike
more often, so windows with other values must also be consistent: wherever the
item repeats a value, the document must repeat its replacement.  Windows that
hold a value with two replacements do not count, unless all their values are
the item's own.

A document is reported when it holds half of an item's windows, or a long quote
word for word, however small a part of the item that is.  In a short item one
changed word can break most windows, so those are also joined with each of their
words left out.

Documents only send windows whose hash is marked in a bit table of fixed size
made from all benchmark windows, so the join sees few rows and the table that
tasks hold does not grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text_blocks import TextBlock, mix, text_blocks

WINDOW = 8
LEAST_LITERAL = 4        # words of a template window that are no placeholders
LEAST_SHARE = 0.5        # of an item's windows that a document must contain, or else
QUOTE = 13               # words of the item in a row
SHORT = 3 * WINDOW - 1   # from so many words on, half of the windows outlive a changed word
TABLE_BITS = 26
WHOLE = 1 << 62          # bytes; more than any block has

UNITS = tuple(("mm cm m km in ft yd mi inches feet yards miles metres meters kilometres kilometers "
         "mg g kg t oz lb lbs grams kilograms pounds ounces tons ml l litres liters gallons "
         "s sec min h hr seconds minutes hours days weeks months years "
         "mph kph km/h m/s hz khz mhz ghz w kw v a j kj cal kcal pa kpa percent degrees "
         "dollars cents euros usd eur gbp").split())
NUMBERS = tuple(("one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
                 "fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy "
                 "eighty ninety hundred thousand million").split())
NUMBER, UNIT, NAME = mix(np.array([11, 12, 13], dtype=np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = [np.uint64(pow(int(_STEP), WINDOW - 1 - i, 1 << 64)) for i in range(WINDOW)]

_PART_OF_WORD = np.zeros(256, dtype=bool)
_PART_OF_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@cache
def _hashes(names: tuple[str, ...]) -> np.ndarray:
    block = next(text_blocks(pa.array([" ".join(names)])))
    first, last, _ = block.words()
    return np.sort(block.hashes(first, last))


def _among(words: np.ndarray, names: tuple[str, ...]) -> np.ndarray:
    known = _hashes(names)
    return known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words


def _real_words(block: TextBlock):
    """Start and end of each word that has a letter or digit, the same trimmed, and its document."""
    first, last, edges = block.words()
    owner = np.repeat(np.arange(len(block)), np.diff(edges))
    place = np.arange(len(block.data))
    inner = _PART_OF_WORD[block.data]
    after = np.minimum.accumulate(np.where(inner, place, len(place))[::-1])[::-1]
    before = np.maximum.accumulate(np.where(inner, place, -1))
    trimmed_first, trimmed_last = after[first], before[last - 1] + 1
    real = trimmed_first < trimmed_last
    return first[real], last[real], trimmed_first[real], trimmed_last[real], owner[real]


def template_words(block: TextBlock, lowered: TextBlock):
    """Hash of every word, its template form, whether that is a placeholder, and its document.

    ``lowered`` has the same texts with all letters in lower case, whose bytes
    may lie elsewhere.  Words without a letter or digit are skipped.
    """
    _, _, trimmed_first, _, owner = _real_words(block)
    words = lowered.hashes(*_real_words(lowered)[2:4])

    begins = block.raw[trimmed_first]
    number = (begins >= 48) & (begins <= 57) | _among(words, NUMBERS)
    same_text = np.append(False, owner[1:] == owner[:-1])
    unit = _among(words, UNITS)
    unit &= same_text & np.append(False, number[:-1])
    # Where a sentence begins any word may stand for a name: names do so too, and on both
    # sides the first word is a placeholder alike.
    name = (begins >= 65) & (begins <= 90) & ~number
    form = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words)))
    return words, form, number | unit | name, owner


def _window_hashes(words: np.ndarray) -> np.ndarray:
    """Unmixed hash of the window that begins at each word."""
    n = len(words) - WINDOW + 1
    hashed = np.zeros(n, dtype=np.uint64)
    for i in range(WINDOW):
        hashed = hashed * _STEP + words[i:n + i]
    return hashed


def _windows(texts: DataFrame, id_column: str, text_column: str,
             marked: np.ndarray | None) -> DataFrame:
    """Windows of all texts: ``id``, ``pos``, ``templated``, ``complete``, ``hash`` and ``slots``.

    A window is listed as it stands (``complete``), and once more as a template
    if it has placeholders and enough other words.  Then ``slots``, else null,
    has a number for each word: 0 for a literal one, else the hash of what the
    placeholder stands for.  ``templated`` tells whether other values can be
    found at this position.  Windows with one word left out follow.  With
    ``marked``, only windows whose bit is set there; without, only short texts
    have windows with a word left out.
    """
    shared = None if marked is None else texts.sparkSession.sparkContext.broadcast(marked)

    def is_marked(hashed: np.ndarray) -> np.ndarray:
        bit = hashed >> np.uint64(64 - TABLE_BITS)
        word = shared.value[(bit >> np.uint64(6)).astype(np.int64)]
        return (word >> (bit & np.uint64(63))) & np.uint64(1) == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                lowered = next(text_blocks(
                    batch.column(2).slice(block.rows.start, len(block)), WHOLE))
                words, form, slot, owner = template_words(block, lowered)
                n = len(words) - WINDOW + 1
                if n <= 0:
                    continue
                whole = owner[:n] == owner[WINDOW - 1:]
                literal = sum(~slot[i:n + i] * np.int8(1) for i in range(WINDOW))
                templated = whole & (literal >= LEAST_LITERAL)
                brief = whole
                if shared is None:
                    brief = whole & (np.bincount(owner)[owner[:n]] < SHORT)
                plain = _window_hashes(words)
                forms = chain(
                    [(plain, whole, True, False),
                     (_window_hashes(form), templated & (literal < WINDOW), False, True)],
                    ((plain - words[i:n + i] * _WEIGHTS[i], brief, False, False)
                     for i in range(WINDOW)))
                for hashed, wanted, complete, has_slots in forms:
                    hashed = mix(hashed)
                    at = np.flatnonzero(wanted if shared is None else wanted & is_marked(hashed))
                    if not len(at):
                        continue
                    slots = pa.nulls(len(at), pa.list_(pa.int64()))
                    if has_slots:
                        every = at[:, None] + np.arange(WINDOW)
                        values = np.where(slot[every], words[every], 0).astype(np.uint64)
                        slots = pa.ListArray.from_arrays(
                            np.arange(len(at) + 1, dtype=np.int32) * WINDOW,
                            values.view(np.int64).ravel())
                    document_start = np.searchsorted(owner, owner[at])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(block.rows.start, len(block))
                         .take(pa.array(owner[at])),
                         pa.array((at - document_start).astype(np.int64)), pa.array(templated[at]),
                         pa.array(np.full(len(at), complete)),
                         pa.array(hashed[at].view(np.int64)), slots],
                        names=["id", "pos", "templated", "complete", "hash", "slots"])

    text = F.col(text_column).cast("string")
    # By way of capitals, letters with two small forms become one.
    picked = texts.select(F.col(id_column).alias("id"), text.alias("text"),
                          F.lower(F.upper(text)).alias("lowered")).where("id IS NOT NULL")
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(
        run, f"id {kind}, pos BIGINT, templated BOOLEAN, complete BOOLEAN, hash BIGINT, "
             "slots ARRAY<BIGINT>")


def _marked(windows: DataFrame) -> np.ndarray:
    """The bit table of all window hashes; at most ``2**TABLE_BITS`` bits reach the driver."""
    bit = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    words = (windows.groupBy(F.shiftright(bit, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(hash, {64 - TABLE_BITS})"
                                  " & 63 AS INT))")).alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return table


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``share`` (of the item's windows that the
    document contains; of those that can be templates, if that is more) and
    ``altered`` (whether numbers, names or units differ).  The share is below
    ``least_share`` where only a quote of ``QUOTE`` words was found.  Null and empty texts,
    and rows without an id, match nothing; repeated rows change nothing.  Items
    of fewer than eight words cannot be told from chance and are not searched;
    those made mostly of placeholders are only found with their own values.
    """
    # Benchmarks are small beside a corpus; a written copy spares parsing them twice.
    items = _windows(benchmark, item_column, item_text_column, None).distinct().checkpoint()
    sizes = items.groupBy("id").agg(
        F.countDistinct("pos").alias("windows"),
        F.countDistinct(F.when(F.col("templated"), F.col("pos"))).alias("templates"))
    found = _windows(docs, id_column, text_column, _marked(items))
    pairs = (found.select(F.col("id").alias("doc_id"), F.col("pos").alias("doc_pos"), "hash",
                          F.col("slots").alias("doc_slots"))
             .join(items.withColumnRenamed("id", "item_id"), "hash"))
    replaced = F.expr("filter(arrays_zip(slots, doc_slots), s -> s.slots != 0)")
    place = F.struct("pos", "templated")
    more = QUOTE - WINDOW
    own_values = F.col("slots").isNull() | (F.col("slots") == F.col("doc_slots"))
    alignments = (
        pairs.groupBy("doc_id", "item_id", (F.col("doc_pos") - F.col("pos")).alias("shift"))
        .agg(F.array_sort(F.collect_set(F.when(F.col("complete"), F.col("pos")))).alias("verbatim"),
             F.collect_set(F.when(own_values, place)).alias("same"),
             F.collect_set(F.when(~own_values, F.struct(place.alias("place"),
                                                        replaced.alias("replaced")))).alias("alike"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set(replaced)))).alias("replaced"))
        # Values of the item that stand for two values of the document.
        .withColumn("torn", F.expr("filter(replaced, (s, i) -> "
                                   "get(replaced, i - 1).slots <=> s.slots).slots"))
        .withColumn("places", F.array_union("same", F.expr(
            "filter(alike, w -> NOT arrays_overlap(w.replaced.slots, torn)).place")))
        .withColumn("quoted", F.expr(f"exists(transform(verbatim, (p, i) -> get(verbatim, i - {more})"
                                     f" <=> p - {more}), q -> q)"))
        .where(F.size("places") > 0))
    return (alignments.groupBy("doc_id", "item_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("found"),
                 F.max("quoted").alias("quoted"),
                 F.max(F.expr("exists(replaced, s -> s.slots != s.doc_slots)")).alias("altered"))
            .join(sizes.withColumnRenamed("id", "item_id"), "item_id")
            .withColumn("share", F.greatest(
                F.size("found") / F.col("windows"),
                F.try_divide(F.size(F.filter("found", lambda p: p["templated"])), "templates")))
            .where((F.col("share") >= least_share) | F.col("quoted"))
            .select("doc_id", "item_id", "share", "altered"))
