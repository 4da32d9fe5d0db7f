"""Counts per route, per destination, per country text and per name text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import year_of
from tripflow.operators.cleaning import CLEAN_CTE

ROUTE_COUNTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT origin, destination, count(DISTINCT teleport_id) AS teleports, count(*) AS legs,
       count(DISTINCT passenger_id) AS passengers
FROM clean GROUP BY origin, destination
"""

COUNTRY_ARRIVALS_SQL = f"""
WITH {CLEAN_CTE}
SELECT destination, count(*) AS legs, count(DISTINCT teleport_id) AS teleports,
       count(DISTINCT passenger_id) AS passengers
FROM clean WHERE destination IS NOT NULL GROUP BY destination
"""

TOP_ROUTES_PER_YEAR_SQL = f"""
WITH {CLEAN_CTE},
routes AS (SELECT year(teleport_date) AS year, origin, destination,
                  count(DISTINCT teleport_id) AS teleports
           FROM clean WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year
                                        ORDER BY teleports DESC, origin, destination) AS place
           FROM routes)
SELECT year, origin, destination, teleports, place FROM ranked WHERE place <= 10
"""

COUNTRY_VALUES_SQL = """
SELECT country, count(*) AS legs FROM (
  SELECT origin AS country FROM teleports UNION ALL SELECT destination FROM teleports)
WHERE country IS NOT NULL GROUP BY country
"""

NAME_VALUES_SQL = """
SELECT name, count(*) AS uses FROM (
  SELECT first_name AS name FROM passengers UNION ALL SELECT last_name FROM passengers)
WHERE name IS NOT NULL GROUP BY name
"""


def route_counts(legs: DataFrame) -> DataFrame:
    """Per (origin, destination), exact text with null a value of its own: trips, legs, travellers."""
    return legs.groupBy("origin", "destination").agg(
        F.count_distinct("teleport_id").alias("teleports"),
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("passenger_id").alias("passengers"))


def country_arrivals(legs: DataFrame) -> DataFrame:
    """Per non-null destination text: legs reaching it, distinct trips and distinct travellers."""
    return (legs.where(F.col("destination").isNotNull()).groupBy("destination").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("teleport_id").alias("teleports"),
        F.count_distinct("passenger_id").alias("passengers")))


def top_routes_per_year(legs: DataFrame, k: int = 10) -> DataFrame:
    """For each year the ``k`` routes with most distinct trips (ties by origin, destination).

    ``row_number() <= k`` lets Spark insert a partial per-year limit
    before the window's shuffle, so each task sends at most ``k`` rows per
    year.
    """
    routes = (legs.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
              .groupBy(year_of("teleport_date").alias("year"), "origin", "destination")
              .agg(F.count_distinct("teleport_id").alias("teleports")))
    w = Window.partitionBy("year").orderBy(F.col("teleports").desc(), "origin", "destination")
    return (routes.withColumn("place", F.row_number().over(w).cast("bigint"))
            .where(F.col("place") <= k))


def _value_counts(df: DataFrame, columns: list[str], name: str, count_name: str) -> DataFrame:
    # One scan: every row yields one value per column; counts combine map-side.
    values = df.select(F.explode(F.array(*columns)).alias(name))
    return (values.where(F.col(name).isNotNull()).groupBy(name)
            .agg(F.count(F.lit(1)).alias(count_name)))


def country_values(teleports: DataFrame) -> DataFrame:
    """Every distinct non-null origin or destination text with how often it is used."""
    return _value_counts(teleports, ["origin", "destination"], "country", "legs")


def name_values(passengers: DataFrame) -> DataFrame:
    """Every distinct non-null first or last name text with how often it is used."""
    return _value_counts(passengers, ["first_name", "last_name"], "name", "uses")
