"""Parquet tables of the trip log, read by name from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TELEPORT_COLUMNS = ["passenger_id", "teleport_id", "origin", "destination",
                    "teleport_date", "recorded_at"]
PASSENGER_COLUMNS = ["passenger_id", "first_name", "last_name"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def teleports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip log: one row per passenger per trip."""
    return read_table(spark, tables_dir, "teleports")


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger name rows."""
    return read_table(spark, tables_dir, "passengers")


def teleport_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip feed lines, every field a string bound by header name."""
    return read_table(spark, tables_dir, "teleport_lines")


def passenger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw passenger feed lines."""
    return read_table(spark, tables_dir, "passenger_lines")


def passenger_id_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved id pseudonyms (old_id, new_id)."""
    return read_table(spark, tables_dir, "passenger_id_map")


def country_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved country pseudonyms (code, pseudonym)."""
    return read_table(spark, tables_dir, "country_pseudonyms")


def trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip CSV files, one row each with the file's whole text."""
    return read_table(spark, tables_dir, "trip_files")
