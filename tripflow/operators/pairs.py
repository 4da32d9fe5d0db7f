"""Passengers who travel together: trip manifests and companion pair counts.

A trip with ``n`` rows has ``n(n-1)/2`` pairs of rows.  Instead of
materialising them, each trip is first reduced to its distinct
passengers with their multiplicity ``m`` (a passenger listed twice has
``m = 2``).  A pair of different passengers p < q on the trip then stands
for ``m_p * m_q`` row pairs and a self-pair for ``m_p(m_p-1)/2``.  A large trip's
passengers are dealt into blocks, as many as its size asks for, and every two
blocks meet in a place of their own; the legs are shuffled once, to those places.
No task or row ever holds a whole large trip, and the pairs are added up by as many
tasks as their number asks for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import year_of
from tripflow.operators.cleaning import CLEAN_CTE
from tripflow.operators.frequency import NAMES_FIRST_MATCH_CTE
from tripflow.session import tasks_for

_NUMBERED = """numbered AS (
  SELECT teleport_id, teleport_date, passenger_id,
         row_number() OVER (PARTITION BY teleport_id ORDER BY passenger_id) AS rn
  FROM clean)"""

_ROW_PAIRS = """row_pairs AS (
  SELECT a.teleport_id, a.passenger_id AS passenger_id_1, b.passenger_id AS passenger_id_2
  FROM numbered a JOIN numbered b ON a.teleport_id = b.teleport_id AND a.rn < b.rn)"""

RAW_COMPANION_PAIRS_SQL = f"""
WITH {CLEAN_CTE}, {_NUMBERED}, {_ROW_PAIRS}
SELECT teleport_id, least(passenger_id_1, passenger_id_2) AS passenger_id_1,
       greatest(passenger_id_1, passenger_id_2) AS passenger_id_2
FROM row_pairs
"""

COMPANION_EDGES_SQL = f"""
WITH {CLEAN_CTE}, {_NUMBERED}, {_ROW_PAIRS}
SELECT least(passenger_id_1, passenger_id_2) AS passenger_id_1,
       greatest(passenger_id_1, passenger_id_2) AS passenger_id_2, count(*) AS teleports
FROM row_pairs GROUP BY 1, 2
"""

FREQUENT_COMPANIONS_SQL = COMPANION_EDGES_SQL + " HAVING count(*) >= 4"

COMPANIONS_NO_SELF_PAIRS_SQL = f"""
WITH {CLEAN_CTE}
SELECT a.passenger_id AS passenger_id_1, b.passenger_id AS passenger_id_2, count(*) AS teleports
FROM clean a JOIN clean b ON a.teleport_id = b.teleport_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) >= 4
"""

COMPANIONS_OF_PASSENGER_SQL = f"""
WITH frequent AS ({FREQUENT_COMPANIONS_SQL})
SELECT * FROM frequent WHERE passenger_id_1 = 4242424 OR passenger_id_2 = 4242424
"""

_DATED_NUMBERED = """numbered AS (
  SELECT teleport_id, teleport_date, passenger_id,
         row_number() OVER (PARTITION BY teleport_id, teleport_date ORDER BY passenger_id) AS rn
  FROM clean {where})"""

_DATED_PAIRS = """dated_pairs AS (
  SELECT a.teleport_date, least(a.passenger_id, b.passenger_id) AS passenger_id_1,
         greatest(a.passenger_id, b.passenger_id) AS passenger_id_2
  FROM numbered a JOIN numbered b
    ON a.teleport_id = b.teleport_id AND a.teleport_date = b.teleport_date AND a.rn < b.rn)"""

COMPANIONS_BETWEEN_DATES_SQL = f"""
WITH {CLEAN_CTE},
{_DATED_NUMBERED.format(where="WHERE teleport_date BETWEEN DATE '1997-01-01' AND DATE '1997-12-31'")},
{_DATED_PAIRS}
SELECT passenger_id_1, passenger_id_2, count(*) AS teleports,
       min(teleport_date) AS first_date, max(teleport_date) AS last_date
FROM dated_pairs GROUP BY 1, 2 HAVING count(*) >= 3
"""

COMPANIONS_PER_YEAR_SQL = f"""
WITH {CLEAN_CTE}, {_DATED_NUMBERED.format(where="")}, {_DATED_PAIRS}
SELECT year(teleport_date) AS year, passenger_id_1, passenger_id_2, count(*) AS teleports,
       min(teleport_date) AS first_date, max(teleport_date) AS last_date
FROM dated_pairs GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""

COMPANIONS_WITH_NAMES_SQL = f"""
WITH frequent AS ({FREQUENT_COMPANIONS_SQL}), {NAMES_FIRST_MATCH_CTE}
SELECT f.passenger_id_1, f.passenger_id_2, f.teleports,
       CASE WHEN a.passenger_id IS NULL THEN 'Unknown' ELSE a.first_name END AS first_name_1,
       CASE WHEN a.passenger_id IS NULL THEN 'Unknown' ELSE a.last_name END AS last_name_1,
       CASE WHEN b.passenger_id IS NULL THEN 'Unknown' ELSE b.first_name END AS first_name_2,
       CASE WHEN b.passenger_id IS NULL THEN 'Unknown' ELSE b.last_name END AS last_name_2
FROM frequent f
LEFT JOIN names1 a ON a.passenger_id = f.passenger_id_1
LEFT JOIN names1 b ON b.passenger_id = f.passenger_id_2
"""

TELEPORT_MANIFESTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT teleport_id, list(passenger_id ORDER BY passenger_id) AS passenger_ids, count(*) AS legs
FROM clean GROUP BY teleport_id
"""

REPEATED_BOARDINGS_SQL = f"""
WITH {CLEAN_CTE},
same AS (SELECT teleport_id, passenger_id, origin, destination, teleport_date, recorded_at,
                count(*) AS n FROM clean GROUP BY ALL)
SELECT teleport_id, passenger_id, sum(n) AS rows, count(*) AS distinct_rows
FROM same GROUP BY teleport_id, passenger_id HAVING sum(n) > 1
"""

TRIP_SIZE_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE},
sizes AS (SELECT teleport_id, count(*) AS size FROM clean GROUP BY teleport_id)
SELECT size, count(*) AS teleports, count(*) * size * (size - 1) // 2 AS pairs
FROM sizes GROUP BY size
"""

INCONSISTENT_TELEPORTS_SQL = f"""
WITH {CLEAN_CTE},
routes AS (SELECT teleport_id, count(*) AS routes FROM
           (SELECT DISTINCT teleport_id, origin, destination FROM clean) GROUP BY teleport_id),
dates AS (SELECT teleport_id, count(DISTINCT teleport_date) AS dates, count(*) AS legs
          FROM clean GROUP BY teleport_id)
SELECT d.teleport_id, d.dates, r.routes, d.legs
FROM dates d JOIN routes r USING (teleport_id)
WHERE d.dates > 1 OR r.routes > 1
"""


# Rows of a trip that make up a block of its passengers, on average.
BLOCK = 256
# Large trips whose sizes are handed to every task; more are joined like any table.
LISTED_TRIPS = 100_000
# Pairs formed or counted by one task, on average; it holds their counts in memory.
TASK_PAIRS = 1_000_000


def trip_multiplicities(legs: DataFrame, trip: list[str]) -> DataFrame:
    """(trip..., passenger_id, m): how many rows each passenger has on each trip.

    The legs are hash-partitioned on the trip key once, over as many tasks as they
    ask for; the count and any later self-join on the same key reuse that partitioning.
    """
    return (legs.select(*trip, "passenger_id").repartition(tasks_for(legs), *trip)
            .groupBy(*trip, "passenger_id").agg(F.count(F.lit(1)).alias("m")))


def _with_blocks(legs: DataFrame, trip: list[str]) -> tuple[DataFrame, int]:
    """(trip..., passenger_id, blocks): into how many blocks each leg's trip is dealt.

    Also returns about how many pairs the trips have.
    """
    rows = F.col("rows")
    sizes = (legs.groupBy(*trip).agg(F.count(F.lit(1)).alias("rows"))
             .select(*trip, F.ceil(rows / BLOCK).cast("int").alias("blocks"), (rows * rows / 2).alias("pairs")))
    # One row for all small trips together, and one for each large trip.
    large = F.when(F.col("blocks") > 1, F.struct(*trip, "blocks"))
    found = (sizes.groupBy(large.alias("large")).agg(F.sum("pairs").alias("pairs"))
             .orderBy(F.asc_nulls_first("large")).limit(LISTED_TRIPS + 2).collect())
    count = int(sum(row["pairs"] for row in found))
    listed = [row["large"] for row in found if row["large"] is not None]
    if not listed:
        return legs.select(*trip, "passenger_id", F.lit(1).alias("blocks")), count
    sizes = sizes.where(F.col("blocks") > 1).select(*trip, "blocks")
    if len(listed) <= LISTED_TRIPS:
        sizes = F.broadcast(legs.sparkSession.createDataFrame(listed, sizes.schema))
    return legs.select(*trip, "passenger_id").join(sizes, trip, "left") \
        .withColumn("blocks", F.coalesce("blocks", F.lit(1))), count


def pair_weights(legs: DataFrame, trip: list[str] | None = None) -> DataFrame:
    """(trip..., passenger_id_1, passenger_id_2, weight): row pairs per passenger pair per trip.

    ``passenger_id_1 <= passenger_id_2``; a passenger listed ``m`` times
    pairs with itself ``m(m-1)/2`` times.  Only pairs with weight > 0 are
    kept.  A trip of at most ``BLOCK`` rows is one block.  In a larger one each
    passenger belongs to a block by the hash of its id, and goes to every place
    where that block meets another or itself.  There are as many tasks as the number
    of pairs asks for, so a larger log does not need more memory for each.
    """
    return _weights_and_tasks(legs, trip or ["teleport_id"])[0]


def weights_by_pair(legs: DataFrame, trip: list[str] | None = None,
                    facts: DataFrame | None = None) -> DataFrame:
    """``pair_weights`` with all rows of a pair in one task, ready to be added up there.

    These tasks, too, are as many as the number of pairs asks for.  ``facts`` has one
    row per trip, whose further columns all pairs of the trip get.
    """
    weights, tasks = _weights_and_tasks(legs, trip or ["teleport_id"], facts)
    return weights.repartition(tasks, "passenger_id_1", "passenger_id_2")


def _weights_and_tasks(legs: DataFrame, trip: list[str],
                       facts: DataFrame | None = None) -> tuple[DataFrame, int]:
    legs, count = _with_blocks(legs, trip)
    if facts is not None:
        legs, trip = legs.join(facts, trip), facts.columns
    place = [*trip, "low", "high"]
    tasks = max(legs.sparkSession.sparkContext.defaultParallelism, count // TASK_PAIRS)
    dealt = legs.withColumn(
        "own", F.pmod(F.xxhash64("passenger_id"), F.col("blocks")).cast("int"))
    meeting = dealt.select(*trip, "passenger_id", "own", F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = (meeting.select(*trip, F.least("own", "other").alias("low"),
                              F.greatest("own", "other").alias("high"), "own", "passenger_id")
               .repartition(tasks, *place).groupBy(*place, "own", "passenger_id")
               .agg(F.count(F.lit(1)).alias("m")))
    # Two blocks at most meet in one place.
    member, alone = F.struct("passenger_id", "m"), F.col("low") == F.col("high")
    met = members.groupBy(*place).agg(
        F.collect_list(F.when(F.col("own") == F.col("low"), member)).alias("left"),
        F.collect_list(F.when(~alone & (F.col("own") == F.col("high")), member)).alias("right"))
    firsts = met.select(*trip, alone.alias("alone"), F.when(alone, F.col("left")).otherwise(
        F.col("right")).alias("right"), F.posexplode("left").alias("at", "a"))
    # Within one block a passenger meets itself and those after it.
    pairs = firsts.select(*trip, "a", F.explode(F.when(
        F.col("alone"), F.slice("right", F.col("at") + 1, F.size("right")))
        .otherwise(F.col("right"))).alias("b"))
    one, other = F.col("a.passenger_id"), F.col("b.passenger_id")
    weight = F.when(one == other, F.col("a.m") * (F.col("a.m") - 1) / 2) \
        .otherwise(F.col("a.m") * F.col("b.m"))
    weights = pairs.select(*trip, F.least(one, other).alias("passenger_id_1"),
                           F.greatest(one, other).alias("passenger_id_2"),
                           weight.cast("bigint").alias("weight"))
    return weights.where(F.col("weight") > 0), tasks


def weight_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(passenger_id_1, passenger_id_2, change): by how much pairs count more or less than ``before``."""
    signed = (pair_weights(before).withColumn("weight", -F.col("weight"))
              .unionByName(pair_weights(after)))
    return (signed.groupBy("passenger_id_1", "passenger_id_2")
            .agg(F.sum("weight").cast("bigint").alias("change")).where(F.col("change") != 0))


def raw_companion_pairs(legs: DataFrame) -> DataFrame:
    """Every unordered pair of distinct rows on a trip: (teleport_id, passenger_id_1, passenger_id_2).

    A trip with ``n`` rows gives exactly ``n(n-1)/2`` rows; weighted pairs
    are expanded back into repeated rows at the end.
    """
    w = pair_weights(legs)
    return w.select("teleport_id", "passenger_id_1", "passenger_id_2",
                    F.explode(F.sequence(F.lit(1), F.col("weight"))).alias("_k")) \
        .drop("_k")


def companion_edges(legs: DataFrame) -> DataFrame:
    """Shared row-pair counts for every passenger pair that ever met (self-pairs included)."""
    return (weights_by_pair(legs).groupBy("passenger_id_1", "passenger_id_2")
            .agg(F.sum("weight").cast("bigint").alias("teleports")))


def frequent_companions(legs: DataFrame, min_count: int = 4) -> DataFrame:
    """Passenger pairs counted at least ``min_count`` times over all trips (dates ignored)."""
    return companion_edges(legs).where(F.col("teleports") >= min_count)


def companions_no_self_pairs(legs: DataFrame, min_count: int = 4) -> DataFrame:
    """Pairs of different passengers (id1 < id2) with at least ``min_count`` row pairs.

    Rows a, b with a.id < b.id pair up ``m_a * m_b`` times on a trip, the
    same count the general pairing gives, so this is that count without
    the self-pairs.
    """
    return (weights_by_pair(legs).where(F.col("passenger_id_1") < F.col("passenger_id_2"))
            .groupBy("passenger_id_1", "passenger_id_2")
            .agg(F.sum("weight").cast("bigint").alias("teleports"))
            .where(F.col("teleports") >= min_count))


def companions_of_passenger(legs: DataFrame, passenger_id: int,
                            min_count: int = 4) -> DataFrame:
    """Frequent-companion rows in which ``passenger_id`` is on either side.

    Only the passenger's own trips matter, and on each of them only pairs
    with the passenger: its multiplicity ``m_x`` is joined to every
    passenger of the trip, giving ``m_x * m_q`` row pairs with each
    co-traveller ``q`` and ``m_x(m_x-1)/2`` with itself.  The work is
    linear in the size of those trips, not quadratic.
    """
    pid = F.lit(passenger_id).cast("bigint")
    mult = trip_multiplicities(legs, ["teleport_id"])
    mine = mult.where(F.col("passenger_id") == pid).select("teleport_id", F.col("m").alias("mx"))
    with_me = mult.join(mine, "teleport_id")
    q, m, mx = F.col("passenger_id"), F.col("m"), F.col("mx")
    weight = F.when(q == pid, mx * (mx - 1) / 2).otherwise(mx * m).cast("bigint")
    return (with_me.select(F.least(q, pid).alias("passenger_id_1"),
                           F.greatest(q, pid).alias("passenger_id_2"), weight.alias("weight"))
            .where(F.col("weight") > 0)
            .groupBy("passenger_id_1", "passenger_id_2")
            .agg(F.sum("weight").cast("bigint").alias("teleports"))
            .where(F.col("teleports") >= min_count))


def _check_range(min_count: int, start: dt.date, end: dt.date) -> None:
    if min_count < 0:
        raise ValueError(f"min_count must be >= 0, got {min_count}")
    if start > end:
        raise ValueError(f"start {start} is after end {end}")


def companions_between_dates(legs: DataFrame, min_count: int = 3,
                             start: dt.date = dt.date(1997, 1, 1),
                             end: dt.date = dt.date(1997, 12, 31)) -> DataFrame:
    """Pairs sharing at least ``min_count`` trips in [start, end], with first and last shared date.

    A trip is a (teleport_id, teleport_date) pair.  The date filter is on
    a stored column, so it reaches the Parquet scan before any pairing.
    """
    _check_range(min_count, start, end)
    dated = legs.where(F.col("teleport_date").between(F.lit(start), F.lit(end)))
    return (weights_by_pair(dated, ["teleport_id", "teleport_date"])
            .groupBy("passenger_id_1", "passenger_id_2")
            .agg(F.sum("weight").cast("bigint").alias("teleports"),
                 F.min("teleport_date").alias("first_date"),
                 F.max("teleport_date").alias("last_date"))
            .where(F.col("teleports") >= min_count))


def companions_per_year(legs: DataFrame, min_count: int = 3) -> DataFrame:
    """``companions_between_dates`` for every calendar year at once, tagged with the year.

    Trips are (teleport_id, teleport_date) pairs, so every trip lies in one
    year and one pass groups by (year, pair).
    """
    _check_range(min_count, dt.date.min, dt.date.max)
    return (weights_by_pair(legs, ["teleport_id", "teleport_date"])
            .groupBy(year_of("teleport_date").alias("year"), "passenger_id_1", "passenger_id_2")
            .agg(F.sum("weight").cast("bigint").alias("teleports"),
                 F.min("teleport_date").alias("first_date"),
                 F.max("teleport_date").alias("last_date"))
            .where(F.col("teleports") >= min_count))


def companions_with_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Attach one name per side; a passenger without a name row gets 'Unknown' twice.

    ``names`` has one row per passenger (see ``names_first_match``).
    """
    def side(i: int) -> DataFrame:
        return names.select(F.col("passenger_id").alias(f"passenger_id_{i}"),
                            F.col("first_name").alias(f"first_name_{i}"),
                            F.col("last_name").alias(f"last_name_{i}"),
                            F.lit(True).alias(f"_found_{i}"))

    joined = (pairs.join(side(1), "passenger_id_1", "left")
              .join(side(2), "passenger_id_2", "left"))

    def name(col: str, i: int):
        found = F.coalesce(F.col(f"_found_{i}"), F.lit(False))
        return F.when(found, F.col(f"{col}_{i}")).otherwise(F.lit("Unknown")).alias(f"{col}_{i}")

    return joined.select("passenger_id_1", "passenger_id_2", "teleports",
                         name("first_name", 1), name("last_name", 1),
                         name("first_name", 2), name("last_name", 2))


def teleport_manifests(legs: DataFrame) -> DataFrame:
    """Each trip's passenger ids as one ascending list (repeats kept) and its length."""
    return (legs.groupBy("teleport_id")
            .agg(F.array_sort(F.collect_list("passenger_id")).alias("passenger_ids"),
                 F.count(F.lit(1)).alias("legs")))


def repeated_boardings(legs: DataFrame) -> DataFrame:
    """(trip, passenger) with more than one row: rows and distinct rows over all six columns."""
    cols = legs.columns
    same = legs.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (same.groupBy("teleport_id", "passenger_id")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def trip_size_distribution(legs: DataFrame) -> DataFrame:
    """How many trips have each size (rows), and the raw pairs those trips produce."""
    sizes = legs.groupBy("teleport_id").agg(F.count(F.lit(1)).alias("size"))
    return (sizes.groupBy("size").agg(F.count(F.lit(1)).alias("teleports"))
            .select("size", "teleports",
                    (F.col("teleports") * F.col("size") * (F.col("size") - 1) / 2)
                    .cast("bigint").alias("pairs")))


def inconsistent_teleports(legs: DataFrame) -> DataFrame:
    """Trips whose rows carry more than one date or more than one (origin, destination).

    Routes are compared as exact text with null equal to null, by counting
    distinct structs, which group null fields together.
    """
    return (legs.groupBy("teleport_id")
            .agg(F.count_distinct("teleport_date").alias("dates"),
                 F.count_distinct(F.struct("origin", "destination")).alias("routes"),
                 F.count(F.lit(1)).alias("legs"))
            .where((F.col("dates") > 1) | (F.col("routes") > 1)))
