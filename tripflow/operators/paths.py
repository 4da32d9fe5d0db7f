"""Each traveller's route: leg history, path of countries, longest run away from home.

Legs of a passenger are ordered by (teleport_date, teleport_id, origin,
destination), text by code point with nulls first.  The path lists each
leg's origin then its destination and drops every entry equal to the one
just before it (null equal to null).  A run is a maximal stretch of path
entries that are not home (lower-cased text equal to the home code).

The longest run is computed without gathering a passenger's history in
one place, because one pooled account may hold a large share of all
rows.  Legs are split into chunks of one passenger-day; a window inside
each chunk marks which stops survive and which home stretch they fall
in, and each chunk is summarised as (prefix run, suffix run, best inner
run, home count, first and last stop).  Those summaries combine
associatively, so per passenger only one small struct per travel day is
folded in date order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import HOME, is_home
from tripflow.operators.cleaning import CLEAN_CTE
from tripflow.operators.frequency import NAMES_FIRST_MATCH_CTE, names_first_match
from tripflow.session import tasks_for

LEG_ORDER = ["teleport_date", "teleport_id", "origin", "destination"]

_ORDERED_LEGS = """legs AS (
  SELECT passenger_id, teleport_date, teleport_id, origin, destination,
         row_number() OVER (PARTITION BY passenger_id ORDER BY teleport_date, teleport_id,
                            origin NULLS FIRST, destination NULLS FIRST) AS leg
  FROM clean)"""

_MARKED_STOPS = """stops AS (
  SELECT passenger_id, 2 * leg AS pos, origin AS c FROM legs
  UNION ALL SELECT passenger_id, 2 * leg + 1, destination FROM legs),
marked AS (
  SELECT *, lag(c) OVER w AS prev, row_number() OVER w AS k,
         sum(CASE WHEN lower(c) = 'zz' THEN 1 ELSE 0 END) OVER w AS island
  FROM stops WINDOW w AS (PARTITION BY passenger_id ORDER BY pos))"""

LONGEST_RUN_SQL = f"""
WITH {CLEAN_CTE}, {_ORDERED_LEGS}, {_MARKED_STOPS},
runs AS (
  SELECT passenger_id, island,
         count(*) FILTER (WHERE coalesce(lower(c) <> 'zz', true)
                          AND (k = 1 OR c IS DISTINCT FROM prev)) AS n
  FROM marked GROUP BY passenger_id, island)
SELECT passenger_id, max(n) AS longest_run FROM runs GROUP BY passenger_id
"""

TRAVEL_PATHS_SQL = f"""
WITH {CLEAN_CTE}, {_ORDERED_LEGS}, {_MARKED_STOPS}
SELECT passenger_id, list(c ORDER BY pos) FILTER (WHERE k = 1 OR c IS DISTINCT FROM prev) AS path
FROM marked GROUP BY passenger_id
"""

PASSENGER_LEG_HISTORY_SQL = f"""
WITH {CLEAN_CTE}
SELECT passenger_id,
       list({{'teleport_date': teleport_date, 'teleport_id': teleport_id,
              'origin': origin, 'destination': destination}}
            ORDER BY teleport_date, teleport_id, origin NULLS FIRST, destination NULLS FIRST) AS legs
FROM clean GROUP BY passenger_id
"""

NEXT_DESTINATION_MODEL_SQL = f"""
WITH {CLEAN_CTE},
usable AS (SELECT * FROM clean WHERE origin IS NOT NULL AND destination IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY passenger_id
             ORDER BY teleport_date DESC, teleport_id DESC, origin DESC, destination DESC) AS back,
         count(*) OVER (PARTITION BY passenger_id) AS n
  FROM usable),
counts AS (SELECT origin, destination, count(*) AS c FROM ordered WHERE back > 1 GROUP BY ALL),
model AS (
  SELECT origin, destination AS predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY c DESC, destination) AS r
    FROM counts) WHERE r = 1)
SELECT o.passenger_id, o.origin, o.destination AS actual, m.predicted
FROM ordered o LEFT JOIN model m USING (origin)
WHERE o.back = 1 AND o.n >= 2
"""

PASSENGER_PROFILES_SQL = f"""
WITH {CLEAN_CTE},
stats AS (SELECT passenger_id, count(*) AS legs, count(DISTINCT teleport_id) AS teleports,
                 min(teleport_date) AS first_date, max(teleport_date) AS last_date
          FROM clean GROUP BY passenger_id),
countries AS (SELECT passenger_id, count(DISTINCT c) AS countries FROM
              (SELECT passenger_id, origin AS c FROM clean
               UNION ALL SELECT passenger_id, destination FROM clean) GROUP BY passenger_id),
runs AS ({LONGEST_RUN_SQL}),
{NAMES_FIRST_MATCH_CTE}
SELECT s.passenger_id, s.legs, s.teleports, s.first_date, s.last_date, c.countries,
       r.longest_run, n.first_name, n.last_name
FROM stats s JOIN countries c USING (passenger_id) JOIN runs r USING (passenger_id)
LEFT JOIN names1 n USING (passenger_id)
"""


def _leg_struct() -> Column:
    return F.struct(*[F.col(c) for c in LEG_ORDER])


def _histories(legs: DataFrame, *keys: str) -> DataFrame:
    return legs.groupBy(*keys).agg(F.array_sort(F.collect_list(_leg_struct())).alias("legs"))


def passenger_leg_history(legs: DataFrame) -> DataFrame:
    """All clean legs of each passenger as one ordered list of (date, trip, origin, destination).

    The list is the result itself, so each passenger's legs end in one row.
    """
    return _histories(legs, "passenger_id")


def _without_repeats(stops: Column) -> Column:
    """The stops that differ from the one just before them, null being equal to null."""
    return F.filter(stops, lambda x, i: (i == 0) | ~x.eqNullSafe(F.get(stops, i - 1)))


def _paths(legs: DataFrame, *keys: str) -> DataFrame:
    stops = F.flatten(F.transform(F.col("legs"), lambda l: F.array(l["origin"], l["destination"])))
    return (_histories(legs, *keys).select(*keys, stops.alias("stops"))
            .select(*keys, _without_repeats(F.col("stops")).alias("path")))


def travel_paths(legs: DataFrame) -> DataFrame:
    """Each passenger's path of countries with adjacent repeats removed (nulls are entries)."""
    return _paths(legs, "passenger_id")


def _chunk_summaries(legs: DataFrame, home: str) -> DataFrame:
    """One summary per (passenger, day) of its run structure; see the module notes.

    One ordered window pass marks the surviving stops and keeps C, the
    running count of surviving non-home stops.  Every leg that holds a
    home stop records B, the value of C at its last home stop; a home stop
    closes the stretch since the previous one, whose length is B minus the
    previous B.  So the first B is the prefix run, C minus the last B the
    suffix run, and the largest later difference the best inner run.  The
    day's first and last stops are constant within the day and ride along
    as grouping keys, which keeps the aggregate numeric and hash-based.
    There are as many tasks as the log asks for, and they share it by passenger and day.
    """
    legs = legs.select("passenger_id", "teleport_date", "teleport_id", "origin", "destination") \
        .repartition(tasks_for(legs), "passenger_id", "teleport_date")
    chunk = Window.partitionBy("passenger_id", "teleport_date") \
        .orderBy("teleport_id", "origin", "destination")
    before = chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole = chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    origin, dest = F.col("origin"), F.col("destination")
    prev = F.lag(F.struct(dest.alias("d")), 1).over(chunk)
    flagged = legs.select(
        "passenger_id", "teleport_date", "teleport_id", "origin", "destination",
        is_home(origin, home).cast("int").alias("ho"), is_home(dest, home).cast("int").alias("hd"),
        (prev.isNull() | ~origin.eqNullSafe(prev["d"])).alias("kept_o"),
        F.first(origin).over(whole).alias("first"), F.last(dest).over(whole).alias("last"))
    ho, hd = F.col("ho"), F.col("hd")
    counted = flagged.select(
        "passenger_id", "teleport_date", "teleport_id", "origin", "destination", "first", "last",
        (ho + hd).alias("homes"),
        (F.col("kept_o") & (ho == 0)).cast("bigint").alias("c_o"),
        (~dest.eqNullSafe(origin) & (hd == 0)).cast("bigint").alias("c_d"))
    c_before = F.coalesce(F.sum(F.col("c_o") + F.col("c_d")).over(before), F.lit(0).cast("bigint"))
    marked = counted.select(
        "passenger_id", "teleport_date", "teleport_id", "origin", "destination", "first", "last",
        "homes", (F.col("c_o") + F.col("c_d")).alias("contrib"),
        F.when(F.col("homes") > 0, c_before + F.col("c_o")).alias("b"))
    stretch = marked.withColumn("p", F.last("b", ignorenulls=True).over(before))
    b, p = F.col("b"), F.col("p")
    days = stretch.groupBy("passenger_id", "teleport_date", "first", "last").agg(
        F.sum("homes").cast("bigint").alias("h"),
        F.sum("contrib").cast("bigint").alias("total"),
        F.min("b").alias("b_first"), F.max("b").alias("b_last"),
        F.coalesce(F.max(b - p), F.lit(0)).cast("bigint").alias("inner"))
    no_home = F.col("h") == 0
    return days.select(
        "passenger_id", "teleport_date", "h", "inner", "first", "last",
        F.when(no_home, F.col("total")).otherwise(F.col("b_first")).alias("pre"),
        F.when(no_home, F.col("total")).otherwise(F.col("total") - F.col("b_last")).alias("suf"))


# Fold of day summaries in date order; state is (allnh, pre, suf, inner, last, started).
_FOLD = """
aggregate(
  days,
  named_struct('started', false, 'allnh', true, 'pre', 0L, 'suf', 0L, 'inner', 0L,
               'last', CAST(NULL AS STRING)),
  (acc, c) -> named_struct(
    'started', true,
    'allnh', acc.allnh AND c.h = 0,
    'pre', IF(acc.allnh,
              acc.pre + c.pre - IF(acc.started AND acc.last <=> c.first AND NOT c.first_home, 1L, 0L),
              acc.pre),
    'suf', IF(c.h = 0,
              acc.suf + c.pre - IF(acc.started AND acc.last <=> c.first AND NOT c.first_home, 1L, 0L),
              c.suf),
    'inner', greatest(acc.inner, IF(c.h = 0, 0L, c.inner),
                      IF(NOT acc.allnh AND c.h > 0,
                         acc.suf + c.pre
                           - IF(acc.started AND acc.last <=> c.first AND NOT c.first_home, 1L, 0L),
                         0L)),
    'last', c.last),
  acc -> greatest(acc.pre, acc.suf, acc.inner))
"""


def longest_runs(legs: DataFrame, home: str = HOME) -> DataFrame:
    """Per passenger with a leg: the longest stretch of path entries that are not ``home``.

    Runs count visits, not distinct countries.  Work is split by
    passenger-day, so no task holds a whole passenger's history; the last
    step folds at most one summary per day the passenger travelled.
    """
    days = _chunk_summaries(legs, home)
    day = F.struct(
        F.col("teleport_date").alias("d"), F.col("h"), F.col("pre"), F.col("suf"), F.col("inner"),
        F.col("first"), is_home(F.col("first"), home).alias("first_home"), F.col("last"))
    per_passenger = days.groupBy("passenger_id").agg(
        F.array_sort(F.collect_list(day)).alias("days"))
    return per_passenger.select("passenger_id", F.expr(_FOLD).cast("bigint").alias("longest_run"))


def next_destination_model(legs: DataFrame) -> DataFrame:
    """Most frequent next destination per origin, tested on each traveller's latest leg.

    Each passenger's last leg (in path order) is held out and every other
    leg trains.  Training counts are all route counts minus the held-out
    legs, so no leg is matched back to its passenger.  Only passengers
    with at least two usable legs are scored.
    """
    usable = legs.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    last = (usable.groupBy("passenger_id")
            .agg(F.max(_leg_struct()).alias("last"), F.count(F.lit(1)).alias("n")))
    held = last.select("passenger_id", "n", F.col("last.origin").alias("origin"),
                       F.col("last.destination").alias("destination"))
    total = usable.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("c"))
    removed = held.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("r"))
    train = (total.join(removed, ["origin", "destination"], "left")
             .select("origin", "destination",
                     (F.col("c") - F.coalesce(F.col("r"), F.lit(0))).alias("c"))
             .where(F.col("c") > 0))
    # Highest count first, then the smallest destination text.
    model = (train.groupBy("origin")
             .agg(F.min(F.struct((-F.col("c")).alias("neg"), F.col("destination").alias("d")))
                  .alias("best"))
             .select("origin", F.col("best.d").alias("predicted")))
    return (held.where(F.col("n") >= 2).join(model, "origin", "left")
            .select("passenger_id", "origin", F.col("destination").alias("actual"), "predicted"))


def passenger_profiles(legs: DataFrame, passengers: DataFrame, home: str = HOME) -> DataFrame:
    """One row per traveller: legs, trips, first and last date, countries, longest run and a name."""
    # One distinct count per aggregation: a single aggregate with two distinct
    # counts would expand every leg three ways before its shuffle.
    stats = legs.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("teleport_id").alias("teleports"),
        F.min("teleport_date").alias("first_date"),
        F.max("teleport_date").alias("last_date"))
    countries = (legs.select("passenger_id", F.explode(F.array("origin", "destination")).alias("c"))
                 .where(F.col("c").isNotNull()).distinct()
                 .groupBy("passenger_id").agg(F.count(F.lit(1)).alias("countries")))
    stats = stats.join(countries, "passenger_id", "left").withColumn(
        "countries", F.coalesce(F.col("countries"), F.lit(0)).cast("bigint"))
    runs = longest_runs(legs, home)
    names = names_first_match(passengers)
    return (stats.join(runs, "passenger_id").join(names, "passenger_id", "left")
            .select("passenger_id", "legs", "teleports", "first_date", "last_date", "countries",
                    "longest_run", "first_name", "last_name"))


TRIP_GAP_DAYS_SQL = f"""
WITH {CLEAN_CTE},
days AS (SELECT DISTINCT passenger_id, teleport_date FROM clean),
gaps AS (SELECT passenger_id,
                teleport_date - lag(teleport_date) OVER (PARTITION BY passenger_id
                                                         ORDER BY teleport_date) AS gap
         FROM days)
SELECT CAST(gap AS BIGINT) AS gap_days, count(*) AS gaps, count(DISTINCT passenger_id) AS passengers
FROM gaps WHERE gap IS NOT NULL GROUP BY gap
"""


def trip_gap_days(legs: DataFrame) -> DataFrame:
    """Histogram of days between a traveller's consecutive travel days: gap_days, gaps, passengers.

    Legs are first reduced to distinct (passenger, day) pairs, so the
    window over one passenger holds at most one row per calendar day,
    however many legs a pooled account logs.
    """
    days = legs.select("passenger_id", "teleport_date").distinct()
    w = Window.partitionBy("passenger_id").orderBy("teleport_date")
    gaps = days.select("passenger_id",
                       F.datediff("teleport_date", F.lag("teleport_date").over(w)).alias("gap"))
    return (gaps.where(F.col("gap").isNotNull())
            .groupBy(F.col("gap").cast("bigint").alias("gap_days"))
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.count_distinct("passenger_id").alias("passengers")))


def home_return_days(legs: DataFrame, home: str = HOME) -> DataFrame:
    """Days from leaving home to the next return: (days, absences, passengers).

    A departure that is followed by another departure has no logged return and
    is left out, as are legs that neither leave home nor reach it.  Moves are
    ordered within each passenger-day; between days only one small row each is.
    """
    leaves, returns = is_home("origin", home), is_home("destination", home)
    in_day = Window.partitionBy("passenger_id", "teleport_date") \
        .orderBy("teleport_id", "origin", "destination")
    move = F.struct("teleport_id", "origin", "destination", "leaves")
    days = (legs.where(leaves != returns).withColumn("leaves", leaves)
            .withColumn("next_leaves", F.lead("leaves").over(in_day))
            .groupBy("passenger_id", "teleport_date")
            .agg(F.count_if(F.col("leaves") & ~F.col("next_leaves")).alias("same_day"),
                 F.min(move)["leaves"].alias("first_leaves"),
                 F.max(move)["leaves"].alias("last_leaves")))
    by_day = Window.partitionBy("passenger_id").orderBy("teleport_date")
    later = F.col("last_leaves") & ~F.lead("first_leaves").over(by_day)
    counted = days.select(
        "passenger_id", "same_day", F.when(later, 1).otherwise(0).cast("bigint").alias("later"),
        F.datediff(F.lead("teleport_date").over(by_day), "teleport_date").alias("gap"))
    absences = counted.select("passenger_id", F.explode(F.array(
        F.struct(F.lit(0).alias("days"), F.col("same_day").alias("n")),
        F.struct(F.col("gap").alias("days"), F.col("later").alias("n")))).alias("absence"))
    return (absences.where("absence.n > 0")
            .groupBy(F.col("absence.days").cast("bigint").alias("days"))
            .agg(F.sum("absence.n").alias("absences"),
                 F.count_distinct("passenger_id").alias("passengers")))


def tours_outside_home(legs: DataFrame, home: str = HOME) -> DataFrame:
    """Every sequence of countries between two stays at home: (tour, times, passengers).

    The path of each passenger-day is cut at its stays at home.  Stretches
    between two of them are whole tours; only a day's open ends are joined
    with those of the days around it, so no row holds more than a day or a tour.
    """
    days = _paths(legs, "passenger_id", "teleport_date").withColumn("at_home", F.concat(
        F.array(F.lit(-1)),
        F.expr("filter(transform(path, (stop, i) -> IF(coalesce(lower(stop) = "
               f"'{home.lower()}', false), i, -1)), i -> i >= 0)"),
        F.array(F.size("path"))))
    stretches = days.select(
        "passenger_id", "teleport_date", (F.size("at_home") - 2).alias("stays"),
        F.posexplode(F.expr(
            "transform(sequence(1, size(at_home) - 1), k -> "
            "slice(path, at_home[k - 1] + 2, at_home[k] - at_home[k - 1] - 1))")).alias("k", "tour"))
    is_open = (F.col("k") == 0) | (F.col("k") == F.col("stays"))
    # The last stretch of a day with a stay at home begins a tour, the first of any day goes on.
    in_order = Window.partitionBy("passenger_id").orderBy("teleport_date", "k") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = (stretches.where(is_open)
              .withColumn("number", F.count_if(F.col("k") > 0).over(in_order))
              .where(F.size("tour") > 0).groupBy("passenger_id", "number")
              .agg(F.array_sort(F.collect_list(F.struct("teleport_date", "k", "tour"))).alias("parts"))
              .select("passenger_id", F.flatten("parts.tour").alias("stops"))
              .select("passenger_id", _without_repeats(F.col("stops")).alias("tour")))
    tours = stretches.where(~is_open).select("passenger_id", "tour").union(joined)
    return (tours.where(F.size("tour") > 0).groupBy("tour")
            .agg(F.count(F.lit(1)).alias("times"),
                 F.count_distinct("passenger_id").alias("passengers")))


def unlogged_moves(trips: DataFrame, boardings: DataFrame) -> DataFrame:
    """Moves between countries that no trip accounts for: (origin, destination, moves, passengers).

    ``trips`` are conformed and ``boardings`` say who was on them.  Where a
    passenger leaves from another country than the one it last arrived in, it moved
    from ``origin`` to ``destination`` in between; unknown countries tell nothing.
    Trips are ordered within each passenger-day; between days only one small row
    each is.
    """
    seen = boardings.join(trips.select("teleport_id", "teleport_date", "origin", "destination"),
                          "teleport_id")
    in_day = Window.partitionBy("passenger_id", "teleport_date").orderBy("teleport_id")
    within = seen.select("passenger_id", F.lag("destination").over(in_day).alias("was"),
                         F.col("origin").alias("left"))
    trip = F.struct("teleport_id", "origin", "destination")
    days = seen.groupBy("passenger_id", "teleport_date").agg(
        F.min(trip)["origin"].alias("left"), F.max(trip)["destination"].alias("arrived"))
    by_day = Window.partitionBy("passenger_id").orderBy("teleport_date")
    between = days.select("passenger_id", F.lag("arrived").over(by_day).alias("was"), "left")
    return (within.unionByName(between).where(F.col("was") != F.col("left"))
            .groupBy(F.col("was").alias("origin"), F.col("left").alias("destination"))
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("passenger_id").alias("passengers")))
