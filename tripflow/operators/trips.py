"""Trips as analyses assume them: one date, one route and a true passenger count each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import HOME
from tripflow.operators import pairs
from tripflow.session import tasks_for

# Full-width Latin letters stand in Unicode in the order of the ASCII ones.
_WIDE = "".join(chr(0xFF21 + i) for i in range(26)) + "".join(chr(0xFF41 + i) for i in range(26))
_NARROW = "abcdefghijklmnopqrstuvwxyz" * 2
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Country codes, and null.
_CODES = 26 * 26 + 1


def country_code(text: Column) -> Column:
    """Two letters a-z from country text in any case, width and outer spaces; null for the rest."""
    code = F.trim(F.translate(text, _WIDE + _CAPITALS, _NARROW + _NARROW[:26]))
    return F.when(code.rlike(r"^[a-z]{2}\z"), code)


def conform_trips(legs: DataFrame) -> DataFrame:
    """One row per trip id: date, origin, destination, passengers, legs and disagreeing.

    Date, origin and destination are each the most frequent value among the
    trip's rows, the smallest on ties, null without any.  ``disagreeing``
    counts the rows that say otherwise.
    """
    values = ["teleport_date", "origin", "destination"]
    coded = legs.select("teleport_id", "passenger_id", "teleport_date",
                        country_code(F.col("origin")).alias("origin"),
                        country_code(F.col("destination")).alias("destination")) \
        .repartition(tasks_for(legs), "teleport_id")
    chosen = coded.groupBy("teleport_id").agg(
        *[F.mode(c, True).alias(f"the_{c}") for c in values])
    differs = F.lit(False)
    for c in values:
        differs = differs | F.coalesce(F.col(c) != F.col(f"the_{c}"), F.lit(False))
    return (coded.join(chosen, "teleport_id")
            .groupBy("teleport_id", *[F.col(f"the_{c}").alias(c) for c in values])
            .agg(F.count_distinct("passenger_id").alias("passengers"),
                 F.count(F.lit(1)).alias("legs"), F.count_if(differs).alias("disagreeing"))
            .select("teleport_id", *values, "passengers", "legs", "disagreeing"))


def boardings(legs: DataFrame) -> DataFrame:
    """One row per trip and passenger."""
    return legs.select("teleport_id", "passenger_id").distinct()


def oversized_trips(trips: DataFrame, factor: float = 5) -> DataFrame:
    """Conformed trips with more than ``factor`` times the median passengers of their route."""
    route = ["origin", "destination"]
    usual = trips.groupBy(*route).agg(F.median("passengers").alias("usual"))
    same = trips.alias("t").join(usual.alias("u"), [F.col(f"t.{c}").eqNullSafe(F.col(f"u.{c}"))
                                                    for c in route])
    return same.where(F.col("passengers") > factor * F.col("usual")).select(
        "teleport_id", "t.origin", "t.destination", "passengers", "usual")


def companion_pairs_by_route(legs: DataFrame, min_count: int = 4) -> DataFrame:
    """Frequent companion pairs split by the conformed route of the trips they shared.

    Pairs are formed once and carry their trip's route as a number.
    """
    ids = ["passenger_id_1", "passenger_id_2"]
    numbers = [F.coalesce((F.ascii(c) - 97) * 26 + F.ascii(F.substring(c, 2, 1)) - 96, F.lit(0))
               for c in ("origin", "destination")]
    routes = conform_trips(legs).select("teleport_id", (numbers[0] * _CODES + numbers[1]).alias("route"))
    shared = pairs.weights_by_pair(legs, facts=routes).groupBy(*ids, "route") \
        .agg(F.sum("weight").cast("bigint").alias("teleports"))
    in_all = F.sum("teleports").over(Window.partitionBy(*ids))

    def code(number: Column) -> Column:
        letters = F.concat(F.char(F.floor((number - 1) / 26) + 97), F.char((number - 1) % 26 + 97))
        return F.when(number > 0, letters)

    return shared.withColumn("in_all", in_all).where(F.col("in_all") >= min_count).select(
        *ids, code(F.floor(F.col("route") / _CODES)).alias("origin"),
        code(F.col("route") % _CODES).alias("destination"), "teleports")


def crowd_sizes(legs: DataFrame) -> DataFrame:
    """How many passengers hide in crowds of each size: (crowd, passengers).

    A leg's crowd is everyone who travelled on its date and route, and a
    passenger's crowd the smallest of its legs'.  Crowd 1 can be singled out
    by a single known trip.
    """
    facts = ["teleport_date", "origin", "destination"]
    seen = legs.select("passenger_id", *facts).distinct()
    crowds = seen.groupBy(*facts).agg(F.count(F.lit(1)).alias("crowd"))
    same = seen.alias("s").join(crowds.alias("c"), [F.col(f"s.{f}").eqNullSafe(F.col(f"c.{f}"))
                                                    for f in facts])
    return (same.groupBy("passenger_id").agg(F.min("crowd").alias("crowd"))
            .groupBy("crowd").agg(F.count(F.lit(1)).alias("passengers")))


# How much of a leg is told at each level: its date's form, and whether countries are named.
LEVELS = [("yyyy-MM-dd", True), ("yyyy-MM", True), ("yyyy", True), ("yyyy", False)]


def coarsened(legs: DataFrame, level: int, home: str = HOME) -> DataFrame:
    """Legs with ``period``, ``origin`` and ``destination`` as told at a level from 1."""
    form, named = LEVELS[level - 1]

    def place(country: str) -> Column:
        code = country_code(F.col(country))
        return (code if named else F.when(code == home, F.lit(home)).otherwise(F.lit("abroad"))).alias(country)

    return legs.select("passenger_id", "teleport_date", F.date_format("teleport_date", form).alias("period"),
                       place("origin"), place("destination"))


def crowded(told: DataFrame, least: int) -> DataFrame:
    """``told`` legs with ``crowded``: whether ``least`` passengers or more share their values."""
    # Codes have two letters, so an empty text can only stand for null.
    crowd = F.concat_ws("|", "period", *[F.coalesce(c, F.lit("")) for c in ("origin", "destination")])
    told = told.withColumn("crowd", crowd)
    large = (told.select("crowd", "passenger_id").distinct().groupBy("crowd")
             .agg(F.count(F.lit(1)).alias("people")).where(F.col("people") >= least))
    return told.join(large, "crowd", "left").withColumn("crowded", F.col("people").isNotNull()) \
        .drop("crowd", "people")
