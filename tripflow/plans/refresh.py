"""The nightly run: merge the landed feeds, renew all reports, put both in force at once.

A store is a folder.  Each run writes its tables and reports into a new folder
there, and as its last step publishes that folder.  Whoever reads the store gets
the tables and reports of one run, never a mixture; a run that stops leaves
the last one in force and is simply run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import calendar, cleaning, feed, frequency, pairs, paths
from tripflow.plans import reports
from tripflow.sources import content_checksum, publish, published

# Report, its result from trips and names, headers, order, and whether its length is bounded.
REPORTS = [
    ("monthly_teleports", lambda legs, names: calendar.monthly_teleports(legs),
     reports.MONTHLY_HEADER, ["month"], True),
    ("top_passengers_inner", frequency.top_passengers_inner, reports.FREQUENT_HEADER,
     ["-teleports", "passenger_id", "first_name", "last_name"], True),
    ("top_passengers_unknown", frequency.top_passengers_unknown, reports.FREQUENT_HEADER,
     ["-teleports", "passenger_id"], True),
    ("longest_run_outside_home", lambda legs, names: paths.longest_runs(legs),
     reports.RUNS_HEADER, ["-longest_run", "passenger_id"], False),
    ("frequent_companions", lambda legs, names: pairs.frequent_companions(legs),
     reports.PAIRS_HEADER, reports.PAIR_ORDER, False),
    ("companions_between_dates", lambda legs, names: pairs.companions_between_dates(legs),
     reports.PAIRS_RANGE_HEADER, reports.PAIR_ORDER, False),
]


def create_store(teleports: DataFrame, passengers: DataFrame, root: str) -> None:
    """Start a store at ``root`` from a trip log and its passenger names, without reports."""
    folder = f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"
    cleaning.clean_teleports(teleports).write.parquet(f"{folder}/teleports")
    cleaning.clean_passengers(passengers).write.parquet(f"{folder}/passengers")
    publish(teleports.sparkSession, root, folder=folder, feeds="")


def stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the run in force: ``teleports``, ``passengers`` or, after a run, ``quarantine``."""
    return spark.read.parquet(f"{published(spark, root)['folder']}/{table}")


def refresh_reports(trip_lines: DataFrame, name_lines: DataFrame, root: str) -> bool:
    """Merge the landed lines into the store's tables and write all six reports over them.

    Rejected trip lines go into ``quarantine`` with their reason.  Returns
    False, and does nothing, when the last run had the same lines.
    """
    spark = trip_lines.sparkSession
    before = published(spark, root)
    feeds = f"{content_checksum(trip_lines)} {content_checksum(name_lines)}"
    if before["feeds"] == feeds:
        return False
    folder = f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"
    feed.quarantine_rows(trip_lines).write.parquet(f"{folder}/quarantine")
    feed.upsert_teleports(spark.read.parquet(f"{before['folder']}/teleports"),
                          feed.accepted_lines(trip_lines)).write.parquet(f"{folder}/teleports")
    feed.upsert_passengers(spark.read.parquet(f"{before['folder']}/passengers"),
                           feed.ingest_passenger_feed(name_lines)).write.parquet(f"{folder}/passengers")
    legs, names = (spark.read.parquet(f"{folder}/{name}") for name in ("teleports", "passengers"))
    for name, result, headers, order, bounded in REPORTS:
        reports.save_report(result(legs, names), f"{folder}/{name}", headers, order, bounded)
    publish(spark, root, folder=folder, feeds=feeds)
    return True


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all six reports in force, in common columns."""
    folder = published(spark, root)["folder"]
    columns = {"id_1": ("BIGINT", ["month", "passenger_id", "passenger_id_1"]),
               "id_2": ("BIGINT", ["passenger_id_2"]), "number": ("BIGINT", ["teleports", "longest_run"]),
               "first_name": ("STRING", ["first_name"]), "last_name": ("STRING", ["last_name"]),
               "first_date": ("DATE", ["first_date"]), "last_date": ("DATE", ["last_date"])}

    def common(name: str) -> DataFrame:
        rows = spark.read.parquet(f"{folder}/{name}/result")
        return rows.select(F.lit(name).alias("report"), *[
            next((F.col(c) for c in sources if c in rows.columns), F.lit(None)).cast(kind).alias(column)
            for column, (kind, sources) in columns.items()])

    return reduce(DataFrame.unionAll, [common(name) for name, *_ in REPORTS])
