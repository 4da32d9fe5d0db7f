"""Frequent travellers and passenger name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.cleaning import CLEAN_CTE

NAMES_FIRST_MATCH_CTE = """names1 AS (
  SELECT passenger_id, best.f AS first_name, best.l AS last_name FROM (
    SELECT passenger_id,
           arg_min({'f': first_name, 'l': last_name},
                   (first_name IS NOT NULL, coalesce(first_name, ''),
                    last_name IS NOT NULL, coalesce(last_name, ''))) AS best
    FROM passengers WHERE passenger_id >= 0 GROUP BY passenger_id))"""

PASSENGER_TELEPORT_COUNTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT passenger_id, count(*) AS legs, count(DISTINCT teleport_id) AS teleports
FROM clean GROUP BY passenger_id
"""

PASSENGER_NAMES_FIRST_MATCH_SQL = f"WITH {NAMES_FIRST_MATCH_CTE} SELECT * FROM names1"

TOP_PASSENGERS_INNER_SQL = f"""
WITH {CLEAN_CTE},
counts AS (SELECT passenger_id, count(*) AS teleports FROM clean GROUP BY passenger_id)
SELECT c.passenger_id, c.teleports, p.first_name, p.last_name
FROM counts c JOIN passengers p ON p.passenger_id = c.passenger_id AND p.passenger_id >= 0
ORDER BY c.teleports DESC, c.passenger_id, p.first_name NULLS FIRST, p.last_name NULLS FIRST
LIMIT 100
"""

TOP_PASSENGERS_UNKNOWN_SQL = f"""
WITH {CLEAN_CTE}, {NAMES_FIRST_MATCH_CTE},
counts AS (SELECT passenger_id, count(*) AS teleports FROM clean GROUP BY passenger_id),
top AS (SELECT * FROM counts ORDER BY teleports DESC, passenger_id LIMIT 100)
SELECT t.passenger_id, t.teleports,
       CASE WHEN n.passenger_id IS NULL THEN 'Unknown' ELSE n.first_name END AS first_name,
       CASE WHEN n.passenger_id IS NULL THEN 'Unknown' ELSE n.last_name END AS last_name
FROM top t LEFT JOIN names1 n USING (passenger_id)
"""

TOP_PASSENGERS_DISTINCT_SQL = f"""
WITH {CLEAN_CTE},
counts AS (SELECT passenger_id, count(DISTINCT teleport_id) AS teleports
           FROM clean GROUP BY passenger_id),
top AS (SELECT * FROM counts ORDER BY teleports DESC, passenger_id LIMIT 100)
SELECT t.passenger_id, t.teleports, p.first_name, p.last_name
FROM top t JOIN passengers p ON p.passenger_id = t.passenger_id AND p.passenger_id >= 0
"""

TOP_PASSENGERS_WITH_TIES_SQL = f"""
WITH {CLEAN_CTE},
counts AS (SELECT passenger_id, count(DISTINCT teleport_id) AS teleports
           FROM clean GROUP BY passenger_id),
ranked AS (SELECT *, rank() OVER (ORDER BY teleports DESC) AS place FROM counts)
SELECT passenger_id, teleports, place FROM ranked WHERE place <= 100
"""

PASSENGERS_WITHOUT_NAMES_SQL = f"""
WITH {CLEAN_CTE}
SELECT passenger_id, count(*) AS legs FROM clean
WHERE passenger_id NOT IN (SELECT passenger_id FROM passengers)
GROUP BY passenger_id
"""

PASSENGERS_WITH_SEVERAL_NAMES_SQL = """
WITH pairs AS (
  SELECT passenger_id, first_name, last_name, count(*) AS n
  FROM passengers WHERE passenger_id >= 0 GROUP BY ALL)
SELECT passenger_id, count(*) AS names, sum(n) AS rows
FROM pairs GROUP BY passenger_id HAVING count(*) > 1
"""


def leg_counts(legs: DataFrame) -> DataFrame:
    """Legs per passenger (repeated rows count): (passenger_id, teleports)."""
    return legs.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("teleports"))


def distinct_trip_counts(legs: DataFrame) -> DataFrame:
    """Distinct trips per passenger: (passenger_id, teleports)."""
    return legs.groupBy("passenger_id").agg(F.count_distinct("teleport_id").alias("teleports"))


def passenger_teleport_counts(legs: DataFrame) -> DataFrame:
    """Per passenger: legs (rows) and teleports (distinct trips).

    Both aggregates combine map-side, so a pooled account holding a large
    share of all rows still sends only partial counts through the shuffle.
    """
    return legs.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("teleport_id").alias("teleports"))


def names_first_match(passengers: DataFrame) -> DataFrame:
    """One name row per id >= 0: smallest first name, then last name (code point, nulls first)."""
    best = F.min(F.struct("first_name", "last_name")).alias("name")
    return (passengers.where(F.col("passenger_id") >= 0).groupBy("passenger_id").agg(best)
            .select("passenger_id", "name.first_name", "name.last_name"))


def _top(counts: DataFrame, k: int) -> DataFrame:
    # Distributed top-k: each partition keeps its best k, one task merges them.
    return counts.orderBy(F.col("teleports").desc(), F.col("passenger_id").asc()).limit(k)


def top_passengers_inner(legs: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """Leg counts joined to every clean name row, then the first ``k`` rows.

    The join comes before the cut, so passengers without a name row drop
    out and the cut may fall inside one passenger's name rows.
    """
    named = leg_counts(legs).join(
        passengers.where(F.col("passenger_id") >= 0), "passenger_id")
    return (named.orderBy(F.col("teleports").desc(), "passenger_id", "first_name", "last_name")
            .limit(k).select("passenger_id", "teleports", "first_name", "last_name"))


def top_passengers_unknown(legs: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` by legs, then one name each, 'Unknown' for both names when none exists.

    The top-k side has at most ``k`` rows, so it is broadcast; only the
    name rows of those passengers are aggregated.
    """
    top = _top(leg_counts(legs), k)
    names = names_first_match(passengers.join(F.broadcast(top.select("passenger_id")),
                                              "passenger_id", "left_semi"))
    joined = top.join(names.withColumn("_found", F.lit(True)), "passenger_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "passenger_id", "teleports",
        F.when(found, F.col("first_name")).otherwise(F.lit("Unknown")).alias("first_name"),
        F.when(found, F.col("last_name")).otherwise(F.lit("Unknown")).alias("last_name"))


def top_passengers_distinct(legs: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` by distinct trips, then an inner join to clean name rows (may leave fewer than k)."""
    top = _top(distinct_trip_counts(legs), k)
    return (F.broadcast(top).join(passengers.where(F.col("passenger_id") >= 0), "passenger_id")
            .select("passenger_id", "teleports", "first_name", "last_name"))


def top_passengers_with_ties(legs: DataFrame, k: int = 100) -> DataFrame:
    """Everyone placed ``k``-th or better by distinct trips, ties at the cut kept.

    A place is 1 plus the number of passengers with a strictly larger
    count, so it depends only on the count.  The histogram of counts is
    small; its top ``k`` values (at most ``k`` rows) get their places with
    a window over those rows alone, and are broadcast back to the
    per-passenger counts.  No window spans all passengers.
    """
    counts = distinct_trip_counts(legs)
    hist = counts.groupBy("teleports").agg(F.count(F.lit(1)).alias("holders"))
    top_values = hist.orderBy(F.col("teleports").desc()).limit(k)
    w = Window.orderBy(F.col("teleports").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = top_values.select(
        "teleports",
        (F.coalesce(F.sum("holders").over(w), F.lit(0)) + 1).cast("bigint").alias("place"))
    places = places.where(F.col("place") <= k)
    return (counts.join(F.broadcast(places), "teleports")
            .select("passenger_id", "teleports", "place"))


def passengers_without_names(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Travellers with clean legs but no row at all in the passenger table, with their leg counts."""
    counts = legs.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("legs"))
    return counts.join(passengers.select("passenger_id"), "passenger_id", "left_anti")


def passengers_with_several_names(passengers: DataFrame) -> DataFrame:
    """Ids >= 0 with more than one distinct (first, last) pair, nulls equal: names and rows."""
    pairs = (passengers.where(F.col("passenger_id") >= 0)
             .groupBy("passenger_id", "first_name", "last_name")
             .agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("passenger_id")
            .agg(F.count(F.lit(1)).alias("names"), F.sum("n").cast("bigint").alias("rows"))
            .where(F.col("names") > 1))
