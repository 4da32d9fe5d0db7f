"""CSV ingest bound by header name, with strict typed parsing.

Fields are read as strings and bound by the names in the header, never
by position, so files with reordered columns read correctly and columns
that a job does not use may be absent.  An explicit schema is not given
to the CSV reader because it would bind by position.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import empty_to_null, is_clean_leg, parse_date, parse_int

# Header names of the raw trip feed, and of the raw passenger feed.
TELEPORT_FIELDS = ["passengerId", "teleportId", "from", "to", "date"]
PASSENGER_FIELDS = ["passengerId", "firstName", "lastName"]
# A last line that stands alone unless an open quote took it in.
_END = "\x00end"
# Quotes inside a quoted field are doubled, and blanks are data.
CSV_FIELD_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"}


def _literal(path: str) -> str:
    """A path that names just this file, whatever characters its name has."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, one, other, spans): two digests of each file's header line, and whether records span lines.

    The header is the first line of a file's first block.  Numbers are kept per file as
    lines go by, while texts would have all lines sorted.
    """
    if _exists(spark, path):
        path = _literal(path)
    first = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), first.alias("at"),
        F.xxhash64("value").alias("one"), F.xxhash64(F.lit(1), "value").alias("other"),
        (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("open"))
    return lines.groupBy("file").agg(
        F.min_by("one", "at").alias("one"), F.min_by("other", "at").alias("other"),
        F.bool_or("open").alias("spans"))


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], bool]]:
    """The files under ``path``, grouped by their header line and by whether records span lines."""
    # Only file names come to the driver, as they do for any read.
    grouped = _headers(spark, path).groupBy("one", "other", "spans") \
        .agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [([_literal(unquote(name)) for name in r.files], r.spans)
            for r in grouped.orderBy("files").collect()]


def _exists(spark: SparkSession, path: str) -> bool:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


def read_csv_by_header(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Read CSV files that each have a header of their own; return ``fields`` as strings.

    Files with other column orders, further columns or missing ones may lie
    in one folder; a column that a file lacks reads as null.  Quoted fields may
    hold line breaks, and blanks are kept.  A file without such line breaks is
    read by as many tasks as its size asks for.
    """
    tables = []
    for files, spans in _files_by_header(spark, path):
        raw = spark.read.options(**CSV_FIELD_OPTIONS).option("header", True) \
            .option("multiLine", spans).csv(files)
        present = set(raw.columns)
        tables.append(raw.select([
            (F.col(f"`{f}`") if f in present else F.lit(None)).cast("string").alias(f)
            for f in fields]))
    if not tables:
        return spark.createDataFrame([], ", ".join(f"`{f}` STRING" for f in fields))
    return reduce(DataFrame.unionAll, tables)


def parse_teleport_fields(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed legs from raw string fields; unparseable values become the sentinels."""
    keep = keep or []
    return raw.select(
        *[F.col(c) for c in keep],
        parse_int(F.col("passengerId")).alias("passenger_id"),
        parse_int(F.col("teleportId")).alias("teleport_id"),
        empty_to_null(F.col("`from`")).alias("origin"),
        empty_to_null(F.col("`to`")).alias("destination"),
        parse_date(F.col("date")).alias("teleport_date"),
    )


def parse_passenger_fields(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed name rows; unparseable ids become -1 and empty names null."""
    keep = keep or []
    return raw.select(
        *[F.col(c) for c in keep],
        parse_int(F.col("passengerId")).alias("passenger_id"),
        empty_to_null(F.col("firstName")).alias("first_name"),
        empty_to_null(F.col("lastName")).alias("last_name"),
    )


def read_teleports_csv(spark: SparkSession, path: str, clean: bool = True) -> DataFrame:
    """Trip CSV (a file or a folder of parts) as typed legs; ``clean`` drops sentinel rows."""
    legs = parse_teleport_fields(read_csv_by_header(spark, path, TELEPORT_FIELDS))
    return legs.where(is_clean_leg()) if clean else legs


def read_passengers_csv(spark: SparkSession, path: str, clean: bool = True) -> DataFrame:
    """Passenger CSV as typed name rows; ``clean`` drops negative ids."""
    rows = parse_passenger_fields(read_csv_by_header(spark, path, PASSENGER_FIELDS))
    return rows.where(F.col("passenger_id") >= 0) if clean else rows


def landed_lines(files: DataFrame, fields: list[str]) -> DataFrame:
    """Records of landed CSV files, bound by each file's own header.

    ``files`` has one row per file: ``source_file`` and ``value``, its whole
    text.  Output: ``source_file``, ``line_no`` (the line on which a record
    begins; the header is line 1) and ``fields`` as strings, null where the
    file lacks the column or the field is empty and unquoted.  Quoted fields
    may hold commas, doubled quotes and line breaks; blank lines are no
    records.  A quote that is never closed takes in the rest of its file; what it
    took is one record whose fields are all null, and the records before it stay.
    """
    schema = ", ".join(["source_file STRING", "line_no BIGINT", *[f"`{f}` STRING" for f in fields]])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for name, text in zip(*[c.to_pylist() for c in batch.columns]):
                rows = csv.reader(io.StringIO(f"{text or ''}\n{_END}", newline=""),
                                  quoting=csv.QUOTE_NOTNULL)
                header = next(rows)
                at = [header.index(f) if f in header else None for f in fields]
                found, line, closed = [], rows.line_num + 1, header == [_END] or not header
                begun = 1
                for row in rows:
                    closed = row == [_END]
                    if row and not closed:
                        begun = line
                        found.append((name, line, *[row[i] if i is not None and i < len(row) else None
                                                    for i in at]))
                    line = rows.line_num + 1
                if not closed:
                    found[-1:] = [(name, begun, *[None] * len(fields))]
                if found:
                    kinds = [pa.string(), pa.int64(), *[pa.string()] * len(fields)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)],
                        names=["source_file", "line_no", *fields])

    return files.select("source_file", "value").mapInArrow(parse, schema)


def read_landed_feed(spark: SparkSession, landing_dir: str, fields: list[str]) -> DataFrame:
    """Batch read of a landing folder laid out as ``<landing_dir>/source_file=<name>/<part>``."""
    files = spark.read.schema("value STRING, source_file STRING").text(landing_dir, wholetext=True)
    return landed_lines(files, fields)
