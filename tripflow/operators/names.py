"""Passenger names over time, and names that may mean the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripflow.operators.feed import accepted_lines, ingest_passenger_feed
from tripflow.operators.frequency import names_first_match
from tripflow.session import tasks_for, work_dir


def names_at_landing(trip_lines: DataFrame, name_lines: DataFrame,
                     passengers: DataFrame) -> DataFrame:
    """Every accepted trip line with the passenger name that was known when its file landed.

    Files are named by when they arrived: trip files by day, passenger files by
    month.  Passenger lines are known to trip files of later months; the newest
    of them (greatest file name, then line) counts, also where its names are
    null, and ``name_file`` names its file.  Without any, the name comes from
    ``passengers``, by the rule of ``names_first_match``.

    Names are looked up once per passenger and month, not per line, so an
    account that holds many lines adds few rows to the search through time, and
    its lines are matched by month.
    """
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("month")
    landed = accepted_lines(trip_lines).select("source_file", "line_no", "passenger_id", month)
    versions = (ingest_passenger_feed(name_lines).where(F.col("passenger_id") >= 0)
                .groupBy("passenger_id", month)
                .agg(F.max(F.struct("source_file", "line_no", "first_name", "last_name")).alias("name")))
    asked = landed.select("passenger_id", "month").distinct()
    # Within a month the question comes before that month's own names.
    events = (versions.withColumn("is_name", F.lit(True))
              .unionByName(asked.withColumn("is_name", F.lit(False)), allowMissingColumns=True))
    so_far = Window.partitionBy("passenger_id").orderBy("month", "is_name") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.withColumn("known", F.max("name").over(so_far)).where(~F.col("is_name"))
    first = names_first_match(passengers).select(
        "passenger_id", F.struct("first_name", "last_name").alias("first"))
    name = F.col("known").isNotNull()
    resolved = known.join(first, "passenger_id", "left").select(
        "passenger_id", "month",
        *[F.when(name, F.col(f"known.{c}")).otherwise(F.col(f"first.{c}")).alias(c)
          for c in ("first_name", "last_name")],
        F.col("known.source_file").alias("name_file"))
    return landed.join(resolved, ["passenger_id", "month"]).select(
        "source_file", "line_no", "passenger_id", "first_name", "last_name", "name_file")


# Letters at a name's beginning that decide which names are compared; edits count in all.
BEGINNING = 20


def bearers(passengers: DataFrame) -> DataFrame:
    """(name, passenger_id): every name in use, lower-cased and with single blanks, and who bears it."""
    joined = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    name = F.trim(F.regexp_replace(F.lower(joined), " +", " "))
    return (passengers.where(F.col("passenger_id") >= 0).select(name.alias("name"), "passenger_id")
            .where(F.col("name") != "").distinct())


def similar_names(borne: DataFrame) -> DataFrame:
    """(name_1, name_2, edits, passengers_1, passengers_2) for names at most two edits apart.

    ``borne`` comes from ``bearers``.  An edit inserts, deletes or replaces one
    letter.  A name also pairs with itself, and pairs of names that only one and the
    same passenger bears are left out.

    Two such names can be made equal by leaving out at most two letters of each,
    also when only their first ``BEGINNING`` letters are looked at.  So names that have
    a shortened beginning in common are compared.  Most of these beginnings belong to one
    name alone and are dropped at once; until then digests stand for the names.
    """
    # Names are few bytes but have many shortened beginnings, so all cores take a share.
    names = borne.repartition(tasks_for(borne), "name").groupBy("name").agg(
        F.count(F.lit(1)).alias("passengers"), F.min("passenger_id").alias("somebody"))
    # Leaving out letters i and j; with i = j one letter, and with both at 0 none.
    shortened = F.expr(
        "flatten(transform(sequence(0, length(start)), i -> transform(sequence(i, length(start)), "
        "j -> concat(substring(start, 1, i - 1), substring(start, i + 1, greatest(j - i - 1, 0)), "
        "substring(start, greatest(i, j) + 1)))))")
    digest = F.xxhash64("name").alias("digest")
    keys = names.withColumn("start", F.substring("name", 1, BEGINNING)).select(
        digest, F.explode(F.array_distinct(F.transform(shortened, lambda s: F.xxhash64(s)))).alias("key"))
    shared = keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where(F.col("n") > 1)
    path = work_dir(borne.sparkSession, "shared-beginnings")
    shared.join(names.select("name", digest), "digest").select("name", "key").write.parquet(path)
    met = borne.sparkSession.read.parquet(path)
    edits = F.levenshtein("name_1", "name_2", 2).cast("bigint")
    close = (met.toDF("name_1", "key").join(met.toDF("name_2", "key"), "key")
             .where(F.col("name_1") < F.col("name_2")).select("name_1", "name_2").distinct()
             .withColumn("edits", edits).where(F.col("edits") >= 0)
             .unionAll(names.select("name", "name", F.lit(0).cast("bigint"))))
    sides = [names.toDF(f"name_{i}", f"passengers_{i}", f"somebody_{i}") for i in (1, 2)]
    same_person = ((F.col("passengers_1") == 1) & (F.col("passengers_2") == 1)
                   & (F.col("somebody_1") == F.col("somebody_2")))
    return (close.join(sides[0], "name_1").join(sides[1], "name_2").where(~same_person)
            .select("name_1", "name_2", "edits", "passengers_1", "passengers_2"))
