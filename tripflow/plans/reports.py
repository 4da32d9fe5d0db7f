"""Report files and the report suite.

Reports are sorted, headed CSV files, written into a new folder (the write
fails if the folder exists).  Reports of bounded length are one file; those
that grow with the log are files in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import calendar, cleaning, frequency, pairs, paths
from tripflow.session import work_dir
from tripflow.sources import read_report_lines, tables, write_report

# Report headers, exactly as the report consumers expect them.
MONTHLY_HEADER = ["Month", "Number of Teleports"]
FREQUENT_HEADER = ["Passenger", "Number of Teleports", "First name", "Last name"]
FREQUENT_DISTINCT_HEADER = ["Passenger ID", "Number of Teleports", "First Name", "Last Name"]
RUNS_HEADER = ["Passenger ID", "Longest Run"]
PAIRS_HEADER = ["Passenger 1 ID", "Passenger 2 ID", "Number of Teleports together"]
PAIRS_RANGE_HEADER = PAIRS_HEADER + ["From", "To"]

PAIR_ORDER = ["-teleports", "passenger_id_1", "passenger_id_2"]


def write_monthly_report(legs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_report(calendar.monthly_teleports(legs), path, MONTHLY_HEADER, ["month"], mode)


def write_frequent_report(legs: DataFrame, passengers: DataFrame, path: str,
                          missing: str = "skip", mode: str = "errorifexists") -> None:
    """Top 100 travellers; ``missing`` is 'skip' (join, then cut), 'unknown' or 'drop'."""
    if missing == "skip":
        df = frequency.top_passengers_inner(legs, passengers)
        order, header = ["-teleports", "passenger_id", "first_name", "last_name"], FREQUENT_HEADER
    elif missing == "unknown":
        df = frequency.top_passengers_unknown(legs, passengers)
        order, header = ["-teleports", "passenger_id"], FREQUENT_HEADER
    elif missing == "drop":
        df = frequency.top_passengers_distinct(legs, passengers)
        order, header = ["-teleports", "passenger_id"], FREQUENT_DISTINCT_HEADER
    else:
        raise ValueError(f"missing must be 'skip', 'unknown' or 'drop', not {missing!r}")
    write_report(df, path, header, order, mode)


def write_runs_report(legs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    write_report(paths.longest_runs(legs), path, RUNS_HEADER,
                 ["-longest_run", "passenger_id"], mode, single_file=False)


def write_pairs_report(legs: DataFrame, path: str, min_count: int = 4,
                       mode: str = "errorifexists") -> None:
    write_report(pairs.frequent_companions(legs, min_count), path, PAIRS_HEADER, PAIR_ORDER, mode,
                 single_file=False)


def write_pairs_range_report(legs: DataFrame, path: str, min_count: int = 3,
                             start: dt.date = dt.date(1997, 1, 1),
                             end: dt.date = dt.date(1997, 12, 31),
                             mode: str = "errorifexists", single_file: bool = False) -> None:
    df = pairs.companions_between_dates(legs, min_count, start, end)
    write_report(df, path, PAIRS_RANGE_HEADER, PAIR_ORDER, mode, single_file)


REPORTS = ["monthly", "frequent", "frequent_unknown", "runs", "pairs", "pairs_in_range"]


def run_reports(teleports: DataFrame, passengers: DataFrame, out_dir: str,
                min_count: int = 3, start: dt.date = dt.date(1997, 1, 1),
                end: dt.date = dt.date(1997, 12, 31), only: list[str] | None = None,
                mode: str = "errorifexists") -> list[str]:
    """Read and clean both tables once, then write the six reports under ``out_dir``.

    The cleaned tables are persisted (memory, then disk) for the six
    jobs; a lost executor only recomputes its blocks from the scan.
    Returns the folders written, in report order.
    """
    legs = cleaning.clean_teleports(teleports).drop("recorded_at") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    names = cleaning.clean_passengers(passengers).persist(StorageLevel.MEMORY_AND_DISK)
    wanted = only or REPORTS
    written = []
    try:
        for name in wanted:
            path = f"{out_dir.rstrip('/')}/{name}"
            if name == "monthly":
                write_monthly_report(legs, path, mode)
            elif name == "frequent":
                write_frequent_report(legs, names, path, "skip", mode)
            elif name == "frequent_unknown":
                write_frequent_report(legs, names, path, "unknown", mode)
            elif name == "runs":
                write_runs_report(legs, path, mode)
            elif name == "pairs":
                write_pairs_report(legs, path, mode=mode)
            elif name == "pairs_in_range":
                write_pairs_range_report(legs, path, min_count, start, end, mode)
            else:
                raise ValueError(f"unknown report {name!r}")
            written.append(path)
    finally:
        legs.unpersist()
        names.unpersist()
    return written


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all six reports from the tables in ``tables_dir``; return their lines.

    Result columns: report, line_no, line.
    """
    out = work_dir(spark, "reports")
    written = run_reports(tables.teleports(spark, tables_dir), tables.passengers(spark, tables_dir),
                          out)
    frames = [read_report_lines(spark, p).select(F.lit(name).alias("report"), "line_no", "line")
              for name, p in zip(REPORTS, written)]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def monthly_report_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly report as one headed CSV file and return its lines."""
    path = work_dir(spark, "monthly-report")
    legs = cleaning.clean_teleports(tables.teleports(spark, tables_dir))
    write_monthly_report(legs, path)
    return read_report_lines(spark, path)


def pairs_report_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the companions-in-range report (1997, at least 3 trips) and return its lines."""
    path = work_dir(spark, "pairs-report")
    legs = cleaning.clean_teleports(tables.teleports(spark, tables_dir))
    write_pairs_range_report(legs, path, single_file=True)
    return read_report_lines(spark, path)


MONTHLY_REPORT_FILE_SQL = f"""
WITH monthly AS ({calendar.MONTHLY_TELEPORTS_SQL})
SELECT 1 AS line_no, 'Month,Number of Teleports' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY month), month || ',' || teleports FROM monthly
"""

PAIRS_REPORT_FILE_SQL = f"""
WITH ranged AS ({pairs.COMPANIONS_BETWEEN_DATES_SQL})
SELECT 1 AS line_no,
       'Passenger 1 ID,Passenger 2 ID,Number of Teleports together,From,To' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY teleports DESC, passenger_id_1, passenger_id_2),
       passenger_id_1 || ',' || passenger_id_2 || ',' || teleports || ','
         || strftime(first_date, '%Y-%m-%d') || ',' || strftime(last_date, '%Y-%m-%d')
FROM ranged
"""


def save_report(result: DataFrame, root: str, headers: list[str], order: list[str],
                single_file: bool = True) -> DataFrame:
    """Save ``result`` once, write its headed report from the saved rows, return the saved rows.

    The report and the returned table come from one computation; both land
    under ``root``, as ``result`` and ``report``.
    """
    result.write.parquet(f"{root}/result")
    saved = result.sparkSession.read.parquet(f"{root}/result")
    write_report(saved, f"{root}/report", headers, order, single_file=single_file)
    return saved


def _reported(spark: SparkSession, name: str, result: DataFrame, headers: list[str],
              order: list[str], single_file: bool = True) -> DataFrame:
    return save_report(result, work_dir(spark, name), headers, order, single_file)


def _clean_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_teleports(tables.teleports(spark, tables_dir))


def monthly_teleports_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips per month of the year, with the monthly report written alongside."""
    return _reported(spark, "monthly", calendar.monthly_teleports(_clean_legs(spark, tables_dir)),
                     MONTHLY_HEADER, ["month"])


def top_passengers_inner_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = frequency.top_passengers_inner(_clean_legs(spark, tables_dir),
                                        tables.passengers(spark, tables_dir))
    return _reported(spark, "frequent", df, FREQUENT_HEADER,
                     ["-teleports", "passenger_id", "first_name", "last_name"])


def top_passengers_unknown_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = frequency.top_passengers_unknown(_clean_legs(spark, tables_dir),
                                          tables.passengers(spark, tables_dir))
    return _reported(spark, "frequent-unknown", df, FREQUENT_HEADER, ["-teleports", "passenger_id"])


def top_passengers_distinct_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = frequency.top_passengers_distinct(_clean_legs(spark, tables_dir),
                                           tables.passengers(spark, tables_dir))
    return _reported(spark, "frequent-distinct", df, FREQUENT_DISTINCT_HEADER,
                     ["-teleports", "passenger_id"])


def longest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = paths.longest_runs(_clean_legs(spark, tables_dir))
    return _reported(spark, "runs", df, RUNS_HEADER, ["-longest_run", "passenger_id"],
                     single_file=False)


def frequent_companions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = pairs.frequent_companions(_clean_legs(spark, tables_dir))
    return _reported(spark, "pairs", df, PAIRS_HEADER, PAIR_ORDER, single_file=False)


def companions_between_dates_report(spark: SparkSession, tables_dir: str, min_count: int = 3,
                                    start: dt.date = dt.date(1997, 1, 1),
                                    end: dt.date = dt.date(1997, 12, 31)) -> DataFrame:
    df = pairs.companions_between_dates(_clean_legs(spark, tables_dir), min_count, start, end)
    return _reported(spark, "pairs-in-range", df, PAIRS_RANGE_HEADER, PAIR_ORDER,
                     single_file=False)
