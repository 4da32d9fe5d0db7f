"""Estimates with stated error bounds.

These trade exactness for a smaller shuffle: distinct counts use
HyperLogLog++ sketches that merge map-side, and quantiles use Spark's
mergeable quantile summaries, so only fixed-size summaries cross the
network instead of the values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import month_of, year_of
from tripflow.operators.pairs import pair_weights

# Relative standard deviation of the distinct-count sketches; the stated
# 5% bound is ten standard deviations away.
SKETCH_RSD = 0.005
QUANTILES = [0.5, 0.9, 0.99]
# Quantile summary accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_passengers(legs: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct travellers per calendar (year, month)."""
    return (legs.groupBy(year_of("teleport_date").alias("year"),
                         month_of("teleport_date").alias("month"))
            .agg(F.approx_count_distinct("passenger_id", rsd).cast("double").alias("passengers")))


def approx_trip_size_quantiles(legs: DataFrame, quantiles: list[float] | None = None,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of trip size (rows per trip) from a quantile summary."""
    qs = quantiles or QUANTILES
    sizes = legs.groupBy("teleport_id").agg(F.count(F.lit(1)).alias("size"))
    summary = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("v"))
    return summary.select(F.posexplode("v").alias("k", "trip_size")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("k") + 1).alias("quantile"),
        F.col("trip_size").cast("bigint").alias("trip_size"))


def _local_heavy_hitters(share: float):
    # Per input partition: passengers holding at least ``share`` of that partition's rows.
    def find(batches):
        import pandas as pd
        counts, total = [], 0
        for batch in batches:
            total += len(batch)
            counts.append(batch["passenger_id"].value_counts())
        if not counts:
            return
        summed = pd.concat(counts).groupby(level=0).sum()
        heavy = summed[summed >= share * total]
        yield pd.DataFrame({"passenger_id": heavy.index.astype("int64")})
    return find


def approx_frequent_passengers(legs: DataFrame, share: float = 0.001) -> DataFrame:
    """Travellers holding at least ``share`` of all legs, with their leg counts.

    A passenger with ``share`` of all legs holds at least ``share`` of the
    legs of some input partition (otherwise its count would fall short in
    every partition and in total).  So each partition proposes only its
    local heavy hitters, at most ``1/share`` of them, counted with pandas
    inside the task; only those candidates are then counted exactly, and
    the per-passenger shuffle never carries the long tail.  The counts
    returned are exact, which meets any error bound asked of an estimate.
    """
    ids = legs.select("passenger_id")
    candidates = ids.mapInPandas(_local_heavy_hitters(share), "passenger_id LONG").distinct()
    counts = (legs.join(candidates, "passenger_id", "left_semi")
              .groupBy("passenger_id").agg(F.count(F.lit(1)).alias("legs")))
    total = legs.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (counts.where(F.col("legs") >= F.lit(share) * total)
            .select("passenger_id", F.col("legs").cast("double").alias("legs")))


def approx_distinct_pairs(legs: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated number of distinct passenger pairs (a < b) that shared a trip.

    The pairs are never grouped: each trip's pairs feed a HyperLogLog
    sketch per task and only the sketches are merged.
    """
    w = pair_weights(legs).where(F.col("passenger_id_1") < F.col("passenger_id_2"))
    key = F.struct("passenger_id_1", "passenger_id_2")
    return w.agg(F.approx_count_distinct(key, rsd).cast("double").alias("pairs"))
