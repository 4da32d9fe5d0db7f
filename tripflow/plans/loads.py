"""Jobs that load feed files or rewrite tables into a fresh folder and return the result."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import cleaning, contacts, feed, names, parties, pseudonyms, trips
from tripflow.session import work_dir
from tripflow.sources import read_current, tables, write_version
from tripflow.sources.csv import TELEPORT_FIELDS, landed_lines


def load_teleport_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed feed file into a new trip table; return the accepted rows loaded."""
    root = work_dir(spark, "feed-load")
    legs_root, quarantine_root = f"{root}/legs", f"{root}/quarantine"
    feed.load_teleport_feed(tables.teleport_lines(spark, tables_dir), legs_root, quarantine_root)
    loaded = spark.read.parquet(legs_root)
    return loaded.select("source_file", "line_no", "passenger_id", "teleport_id", "origin",
                         "destination", "teleport_date")


def monthly_teleports_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distinct trips over the clean log plus every accepted feed line."""
    state_root = f"{work_dir(spark, 'monthly-feed')}/state"
    legs = cleaning.clean_teleports(tables.teleports(spark, tables_dir))
    feed.update_monthly_state(legs, tables.teleport_lines(spark, tables_dir), state_root)
    return feed.monthly_report_from_state(spark, state_root)


def upsert_teleport_table(spark: SparkSession, table_root: str, lines: DataFrame) -> DataFrame:
    """Merge accepted feed lines into the stored trip table at ``table_root`` (a new version)."""
    base = read_current(spark, table_root)
    write_version(feed.upsert_teleports(base, feed.accepted_lines(lines)), table_root)
    return read_current(spark, table_root)


def upsert_passenger_table(spark: SparkSession, table_root: str, lines: DataFrame) -> DataFrame:
    """Merge parsed passenger feed lines into the stored passenger table (a new version)."""
    base = read_current(spark, table_root)
    write_version(feed.upsert_passengers(base, feed.ingest_passenger_feed(lines)), table_root)
    return read_current(spark, table_root)


def extend_id_map_table(spark: SparkSession, map_root: str, passengers: DataFrame,
                        legs: DataFrame, seed: int = pseudonyms.DEFAULT_SEED) -> DataFrame:
    """Extend the saved id map at ``map_root`` with unseen ids and save it as its new version."""
    saved = read_current(spark, map_root)
    ids = (cleaning.clean_passengers(passengers).select("passenger_id")
           .unionByName(legs.select("passenger_id")))
    write_version(pseudonyms.extend_id_map(saved, ids, seed), map_root)
    return read_current(spark, map_root)


def conform_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of trips and that of who boarded them; return the trips."""
    root = work_dir(spark, "conformed")
    legs = cleaning.clean_teleports(tables.teleports(spark, tables_dir))
    trips.conform_trips(legs).write.parquet(f"{root}/trips")
    trips.boardings(legs).write.parquet(f"{root}/boardings")
    return spark.read.parquet(f"{root}/trips")


def import_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load trip CSV files, each by its own header; return the accepted records."""
    root = work_dir(spark, "trip-files")
    files = tables.trip_files(spark, tables_dir).withColumnRenamed("content", "value")
    feed.load_teleport_feed(landed_lines(files, TELEPORT_FIELDS), f"{root}/legs", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/legs").select("source_file", *feed.LEG_FIELDS)


def write_pseudonymised_passengers(people: DataFrame, out: str, seed: int = pseudonyms.DEFAULT_SEED,
                                   id_space: int | None = None) -> None:
    """Write ``passengers`` under ``out`` and, for the trip job, ``passenger_id_map``.

    Without an ``id_space`` there is room for every passenger.
    """
    ids_path = f"{out}/passenger_id_map"
    pseudonyms.id_map(people, seed, id_space or pseudonyms.id_space_for(people)).write.parquet(ids_path)
    ids = people.sparkSession.read.parquet(ids_path)
    pseudonyms.pseudonymise_passengers(people, ids, pseudonyms.name_map(people, seed)) \
        .write.parquet(f"{out}/passengers")


def write_pseudonymised_teleports(legs: DataFrame, ids: DataFrame, out: str,
                                  seed: int = pseudonyms.DEFAULT_SEED) -> None:
    """Write ``teleports`` under ``out`` by a saved id map and a fresh country map.

    The country map is saved too, as a table and as a JSON object.
    """
    countries_path = f"{out}/country_map"
    pseudonyms.country_map(legs, seed).write.parquet(countries_path)
    countries = legs.sparkSession.read.parquet(countries_path)
    pseudonyms.map_json(countries).coalesce(1).write.text(f"{out}/country_map_json")
    pseudonyms.pseudonymise_teleports(legs, ids, countries).write.parquet(f"{out}/teleports")


def pseudonymise_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the passenger table, saving the id map beside it."""
    out = work_dir(spark, "pseudonymised-passengers")
    write_pseudonymised_passengers(tables.passengers(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/passengers")


def pseudonymise_teleports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the trip log with the id map saved in the folder of tables."""
    out = work_dir(spark, "pseudonymised-teleports")
    write_pseudonymised_teleports(tables.teleports(spark, tables_dir),
                                  tables.passenger_id_map(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/teleports")


def pseudonymise_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite passengers, then trips by the id map just saved; summarise both by pseudonym.

    Travellers without a name row have no pseudonym and share the null row.
    """
    out = work_dir(spark, "pseudonymised")
    write_pseudonymised_passengers(tables.passengers(spark, tables_dir), out)
    write_pseudonymised_teleports(tables.teleports(spark, tables_dir),
                                  spark.read.parquet(f"{out}/passenger_id_map"), out)
    named = spark.read.parquet(f"{out}/passengers").select(
        "passenger_id", F.lit(1).alias("name_rows"), F.lit(0).alias("legs"),
        F.array().cast("array<string>").alias("countries"))
    logged = spark.read.parquet(f"{out}/teleports").select(
        "passenger_id", F.lit(0).alias("name_rows"), F.lit(1).alias("legs"),
        F.array("origin", "destination").alias("countries"))
    both = named.unionByName(logged)
    rows = both.groupBy("passenger_id").agg(F.sum("name_rows").alias("name_rows"),
                                            F.sum("legs").alias("legs"))
    countries = both.select(F.col("passenger_id").alias("id"), F.explode("countries").alias("country")) \
        .groupBy("id").agg(F.count_distinct("country").alias("countries"))
    return rows.join(countries, F.col("passenger_id").eqNullSafe(F.col("id")), "left").select(
        "passenger_id", "name_rows", "legs",
        F.coalesce("countries", F.lit(0).cast("bigint")).alias("countries"))


def trace_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone reached since 1997 from the traveller with the greatest id."""
    return contacts.trace_contacts(cleaning.clean_teleports(tables.teleports(spark, tables_dir)))


def travel_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every party that shared at least four trips."""
    return parties.travel_parties(cleaning.clean_teleports(tables.teleports(spark, tables_dir)))


def similar_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of names and who bears them; return the names that nearly agree."""
    path = f"{work_dir(spark, 'names')}/bearers"
    names.bearers(tables.passengers(spark, tables_dir)).write.parquet(path)
    return names.similar_names(spark.read.parquet(path))


def pseudonymise_with_key(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Rewrite the trip log by a secret key, with no id map.

    The key is taken from the session's ``spark.tripflow.pseudonymKey`` if not
    given.  Without any a new one is drawn, and nothing will match the result later.
    """
    key = key or spark.conf.get("spark.tripflow.pseudonymKey", None) or secrets.token_hex(32)
    path = f"{work_dir(spark, 'keyed-pseudonyms')}/teleports"
    tables.teleports(spark, tables_dir).withColumn(
        "passenger_id", pseudonyms.keyed_pseudonym(F.col("passenger_id"), key)).write.parquet(path)
    return spark.read.parquet(path)


def write_released_log(legs: DataFrame, out: str, least: int = 5) -> None:
    """Write under ``out`` a trip log in which nobody stands out by one known trip.

    Each leg is told as exactly as possible: at the first of the ``trips.LEVELS``
    where at least ``least`` passengers share its values.  Legs that stand out even at
    the last one are withheld.  ``legs`` holds the log, with pseudonyms that
    nobody can turn back, and ``summary`` the number of legs for each level, null
    for those withheld.
    """
    spark, key = legs.sparkSession, secrets.token_hex(32)
    left = legs.select("passenger_id", "teleport_date", "origin", "destination")
    for level in range(1, len(trips.LEVELS) + 1):
        told = trips.crowded(trips.coarsened(left, level), least)
        # The date and the countries' codes stay, for the next level to coarsen.
        told.write.parquet(f"{out}/steps/{level}")
        told = spark.read.parquet(f"{out}/steps/{level}")
        told.where("crowded").select(
            pseudonyms.keyed_pseudonym(F.col("passenger_id"), key).alias("passenger_id"), "period",
            "origin", "destination", F.lit(level).cast("bigint").alias("level")) \
            .write.mode("append").parquet(f"{out}/legs")
        left = told.where("NOT crowded")
    released = spark.read.parquet(f"{out}/legs").groupBy("level").agg(F.count(F.lit(1)).alias("legs"))
    withheld = left.agg(F.lit(None).cast("bigint").alias("level"), F.count(F.lit(1)).alias("legs"))
    released.union(withheld).coalesce(1).write.parquet(f"{out}/summary")


def release_trip_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a trip log that is safe to hand out, and return it."""
    out = work_dir(spark, "released")
    write_released_log(cleaning.clean_teleports(tables.teleports(spark, tables_dir)), out)
    return spark.read.parquet(f"{out}/legs")
