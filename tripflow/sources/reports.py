"""Sorted CSV reports with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Text is kept exactly: blanks stay, and a quote inside a field is doubled.
REPORT_OPTIONS = {"header": True, "dateFormat": "yyyy-MM-dd", "escape": '"',
                  "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _sort_columns(order: list[str]):
    # "-name" sorts descending, "name" ascending; nulls first as Spark does by default.
    cols = []
    for name in order:
        if name.startswith("-"):
            cols.append(F.col(f"`{name[1:]}`").desc())
        else:
            cols.append(F.col(f"`{name}`").asc())
    return cols


def write_report(df: DataFrame, path: str, headers: list[str], order: list[str],
                 mode: str = "errorifexists", single_file: bool = True) -> None:
    """Write ``df`` as CSV with ``headers`` for its columns, rows in ``order``.

    ``order`` names columns of ``df``; a leading ``-`` sorts descending.  With
    ``single_file`` one task sorts and writes the finished rows, which suits reports
    of bounded length.  Others are sorted in ranges, and each range becomes a
    headed part whose name follows the order.  With the default mode an
    existing folder makes the write fail.
    """
    columns = _sort_columns(order)
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(*columns)
    else:
        ordered = df.orderBy(*columns)
    ordered.toDF(*headers).write.mode(mode).options(**REPORT_OPTIONS).csv(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a CSV report folder: (line_no, line), the header once and first.

    Lines are numbered within each block of a file, and the blocks' lengths
    give where each one starts, so a long report is never held in one place.
    """
    place = ["file", "block"]
    raw = spark.read.text(f"{path.rstrip('/')}/*.csv").select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    numbered = raw.withColumn("n", F.row_number().over(Window.partitionBy(*place).orderBy("at")))
    sizes = numbered.groupBy(*place).agg(F.count(F.lit(1)).alias("size"))
    # One row per block of 128 MB; every part repeats the header.
    earlier = Window.orderBy(*place)
    starts = sizes.select(*place, (F.sum("size").over(earlier) - F.col("size")).alias("before"),
                          (F.dense_rank().over(Window.orderBy("file")) - 1).alias("headers"))
    lines = numbered.join(starts, place)
    repeated = (F.col("headers") > 0) & (F.col("block") == 0) & (F.col("n") == 1)
    return lines.where(~repeated).select(
        (F.col("before") + F.col("n") - F.col("headers")).cast("bigint").alias("line_no"), "line")
