"""Who could have been reached from one traveller through shared trips, and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import work_dir

TRIP = ["teleport_id", "teleport_date"]


def trace_contacts(legs: DataFrame, start: dt.date = dt.date(1997, 1, 1),
                   source: int | None = None) -> DataFrame:
    """(passenger_id, reached_on, teleport_id) for everyone reached from ``source`` since ``start``.

    A trip is a (teleport_id, teleport_date) pair.  Everyone on a trip with
    somebody who was reached on an earlier day is reached on the trip's date, and
    passes nothing on that same day.  The source, by default the greatest
    passenger id, counts as reached before ``start`` and has no row.
    ``teleport_id`` is the smallest trip on which it happens.

    Each round takes the passengers whose date has just been lowered, finds the
    later trips of theirs that passed nothing yet, and lowers the dates of those
    trips' passengers.  Every trip is taken once, so there are as many rounds as
    the longest chain of passengers needs, however many days it lasts.  A round
    writes only what it changed.
    """
    spark = legs.sparkSession
    folder = work_dir(spark, "contacts")
    legs.where(F.col("teleport_date") >= F.lit(start)).select(*TRIP, "passenger_id").distinct() \
        .write.parquet(f"{folder}/boardings")
    boardings = spark.read.parquet(f"{folder}/boardings")
    if source is None:
        source = boardings.agg(F.max("passenger_id")).first()[0]

    # Both tables gain a folder each round and are read from there, so plans stay short.
    reached_schema = "passenger_id BIGINT, reached_on DATE"
    trip_schema = "teleport_id BIGINT, teleport_date DATE"
    newest = spark.createDataFrame([(source, start - dt.timedelta(days=1))], reached_schema)
    newest.write.parquet(f"{folder}/reached/round=0")
    taken = spark.createDataFrame([], trip_schema)
    turn = 0
    while not newest.isEmpty():
        turn += 1
        (boardings.join(newest, "passenger_id").where(F.col("teleport_date") > F.col("reached_on"))
         .select(*TRIP).distinct().join(taken, TRIP, "left_anti")
         .write.parquet(f"{folder}/trips/round={turn}"))
        known = spark.read.schema(reached_schema).parquet(f"{folder}/reached") \
            .groupBy("passenger_id").agg(F.min("reached_on").alias("reached_on"))
        woken = spark.read.schema(trip_schema).parquet(f"{folder}/trips/round={turn}")
        (boardings.join(woken, TRIP).groupBy("passenger_id").agg(F.min("teleport_date").alias("date"))
         .join(known, "passenger_id", "left")
         .where(F.col("reached_on").isNull() | (F.col("date") < F.col("reached_on")))
         .select("passenger_id", F.col("date").alias("reached_on"))
         .write.parquet(f"{folder}/reached/round={turn}"))
        newest = spark.read.schema(reached_schema).parquet(f"{folder}/reached/round={turn}")
        taken = spark.read.schema(trip_schema).parquet(f"{folder}/trips")

    dates = spark.read.schema(reached_schema).parquet(f"{folder}/reached") \
        .groupBy("passenger_id").agg(F.min("reached_on").alias("reached_on")) \
        .where(F.col("passenger_id") != F.lit(source))
    return (boardings.join(taken, TRIP).join(dates, "passenger_id")
            .where(F.col("teleport_date") == F.col("reached_on"))
            .groupBy("passenger_id", "reached_on").agg(F.min("teleport_id").alias("teleport_id")))
