"""Groups of any size that keep travelling together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.pairs import weights_by_pair
from tripflow.session import work_dir

_FOUND = "parent BINARY, core BIGINT, party BINARY, trips BIGINT, passengers ARRAY<BIGINT>"


def travel_parties(legs: DataFrame, min_trips: int = 4) -> DataFrame:
    """(passengers, teleports): every party that shared at least ``min_trips`` trips.

    A party is two or more passengers to whom nobody can be added without losing
    one of their common trips; ``teleports`` counts those trips, whatever their dates.

    Any two members of a party share at least ``min_trips`` trips.  So the pairs that do
    are found first, with their trips, and only these are looked at afterwards.

    Parties grow from the empty one.  A round adds to each new party one further
    passenger, and with it everybody who was on all the trips that remain.  The
    result counts only if none of those comes before the added passenger without
    having been in the party: so each party comes from one other party alone, and
    none is found twice.  There are as many rounds as the largest party needs.  A
    party's trips are rows, not a list, so frequent travellers' are spread over tasks.
    """
    spark = legs.sparkSession
    folder = work_dir(spark, "parties")
    aboard = legs.select("teleport_id", "passenger_id").distinct()
    often = aboard.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("left")) \
        .where(F.col("left") >= min_trips)
    aboard.join(often, "passenger_id").write.parquet(f"{folder}/aboard")
    aboard = spark.read.parquet(f"{folder}/aboard")
    pair = ["passenger_id_1", "passenger_id_2"]
    (weights_by_pair(aboard).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*pair)))
     .where(F.col("n") >= min_trips).select("teleport_id", *pair).write.parquet(f"{folder}/together"))
    together = spark.read.parquet(f"{folder}/together")
    later = together.toDF("teleport_id", "core", "passenger_id")
    earlier = together.toDF("teleport_id", "passenger_id", "core")
    # Everyone who may belong to a party with the core, itself included.
    company = later.unionByName(earlier).unionByName(
        aboard.select("teleport_id", F.col("passenger_id").alias("core"), "passenger_id"))

    # The first round adds each passenger to the empty party.
    nobody = F.lit(b"")
    added = aboard.join(company.where("core != passenger_id").select("passenger_id").distinct(), "passenger_id") \
        .select(nobody.alias("party"), F.col("passenger_id").alias("core"), "left", "teleport_id")
    parents = spark.range(1).select(nobody.alias("party"), F.array().cast("array<bigint>").alias("members"))
    turn = 0
    while True:
        turn += 1
        added.write.parquet(f"{folder}/added/round={turn}")
        added = spark.read.parquet(f"{folder}/added/round={turn}")
        common = (added.join(company, ["core", "teleport_id"])
                  .groupBy("party", "core", "left", "passenger_id").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") == F.col("left")).groupBy("party", "core", "left")
                  .agg(F.sort_array(F.collect_list("passenger_id")).alias("passengers")))
        before = "filter({}, p -> p < core)"
        # 128 bits of a digest tell parties apart.
        digest = F.unhex(F.substring(F.sha2(F.array_join("passengers", ","), 256), 1, 32))
        (common.join(parents, "party")
         .where(F.expr(f"{before.format('passengers')} = {before.format('members')}"))
         .select(F.col("party").alias("parent"), "core", digest.alias("party"),
                 F.col("left").alias("trips"), "passengers")
         .write.parquet(f"{folder}/found/round={turn}"))
        found = spark.read.schema(_FOUND).parquet(f"{folder}/found/round={turn}")
        if found.isEmpty():
            break
        parents = found.select("party", F.col("passengers").alias("members"))
        newest = added.select(F.col("party").alias("parent"), "core", "teleport_id") \
            .join(found.drop("passengers"), ["parent", "core"])
        # Whoever was on all of a party's trips belongs to it already.
        met = newest.join(later, ["core", "teleport_id"]).withColumn(
            "left", F.count(F.lit(1)).over(Window.partitionBy("party", "passenger_id")))
        added = met.where((F.col("left") >= min_trips) & (F.col("left") < F.col("trips"))) \
            .select("party", F.col("passenger_id").alias("core"), "left", "teleport_id")
    return spark.read.schema(_FOUND).parquet(f"{folder}/found").where(F.size("passengers") > 1) \
        .select("passengers", F.col("trips").alias("teleports"))
