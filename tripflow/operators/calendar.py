"""Counts by calendar month, and a straight-line trend of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tripflow.functions import month_of, utc_day_number, year_of
from tripflow.operators.cleaning import CLEAN_CTE

MONTHLY_TELEPORTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT month(teleport_date) AS month, count(DISTINCT teleport_id) AS teleports
FROM clean GROUP BY 1
"""

MONTHLY_TELEPORTS_FIRST_DATE_SQL = f"""
WITH {CLEAN_CTE},
firsts AS (SELECT teleport_id, min(teleport_date) AS d FROM clean GROUP BY teleport_id)
SELECT month(d) AS month, count(*) AS teleports FROM firsts GROUP BY 1
"""

MONTHLY_TELEPORTS_BY_YEAR_SQL = f"""
WITH {CLEAN_CTE}
SELECT year(teleport_date) AS year, month(teleport_date) AS month,
       count(DISTINCT teleport_id) AS teleports
FROM clean GROUP BY 1, 2
"""

MONTHLY_ACTIVE_PASSENGERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT year(teleport_date) AS year, month(teleport_date) AS month,
       count(DISTINCT passenger_id) AS passengers,
       count(DISTINCT teleport_id) AS teleports, count(*) AS legs
FROM clean GROUP BY 1, 2
"""

TRIP_VOLUME_FORECAST_SQL = f"""
WITH {CLEAN_CTE},
months AS (SELECT range AS t FROM range(96)),
counts AS (
  SELECT (year(teleport_date) - 1995) * 12 + month(teleport_date) - 1 AS t,
         count(DISTINCT teleport_id) AS y
  FROM clean WHERE teleport_date BETWEEN DATE '1995-01-01' AND DATE '2002-12-31'
  GROUP BY 1),
series AS (SELECT m.t, coalesce(c.y, 0) AS y FROM months m LEFT JOIN counts c USING (t)),
fit AS (SELECT regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM series)
SELECT CAST(2003 AS BIGINT) AS year, CAST(f.range - 95 AS BIGINT) AS month,
       fit.a + fit.b * f.range AS forecast
FROM fit, range(96, 108) f
"""


def monthly_teleports(legs: DataFrame) -> DataFrame:
    """Distinct trips per month of the year (year ignored); a trip dated in two months counts in both.

    ``count_distinct`` plans as a partial (month, trip) de-duplication
    before the shuffle, so at most one row per trip and month crosses
    the network, and the final exchange carries only partial counts.
    """
    return (legs.select(month_of("teleport_date").alias("month"), "teleport_id")
            .groupBy("month").agg(F.count_distinct("teleport_id").alias("teleports")))


def monthly_teleports_first_date(legs: DataFrame) -> DataFrame:
    """Trips per month of the year, each trip counted once in the month of its earliest date."""
    firsts = legs.groupBy("teleport_id").agg(F.min("teleport_date").alias("first_date"))
    return (firsts.groupBy(month_of("first_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("teleports")))


def monthly_teleports_by_year(legs: DataFrame) -> DataFrame:
    """Distinct trips per calendar (year, month)."""
    return (legs.groupBy(year_of("teleport_date").alias("year"),
                         month_of("teleport_date").alias("month"))
            .agg(F.count_distinct("teleport_id").alias("teleports")))


def monthly_active_passengers(legs: DataFrame) -> DataFrame:
    """Per calendar (year, month): distinct travellers, distinct trips and legs."""
    return (legs.groupBy(year_of("teleport_date").alias("year"),
                         month_of("teleport_date").alias("month"))
            .agg(F.count_distinct("passenger_id").alias("passengers"),
                 F.count_distinct("teleport_id").alias("teleports"),
                 F.count(F.lit(1)).alias("legs")))


def trip_volume_forecast(legs: DataFrame, first_year: int = 1995, last_year: int = 2002,
                         horizon: int = 12) -> DataFrame:
    """Least-squares line through monthly distinct-trip counts, projected ``horizon`` months on.

    Months run from January of ``first_year`` to December of
    ``last_year``; a month without legs counts as 0.  The fit needs only
    the sums of y and t*y over the months with legs, because the sums
    over t are fixed by the number of months, so no calendar table is
    joined.  The coefficients come from one global aggregate row, and the
    forecast rows are generated from it.
    """
    n = (last_year - first_year + 1) * 12
    sum_t = n * (n - 1) / 2.0
    sum_tt = (n - 1) * n * (2 * n - 1) / 6.0
    t = ((F.year("teleport_date") - first_year) * 12 + F.month("teleport_date") - 1)
    counts = (legs.where(F.year("teleport_date").between(first_year, last_year))
              .groupBy(t.alias("t")).agg(F.count_distinct("teleport_id").alias("y")))
    sums = counts.agg(F.coalesce(F.sum("y"), F.lit(0)).cast("double").alias("sy"),
                      F.coalesce(F.sum(F.col("y") * F.col("t")), F.lit(0)).cast("double").alias("sty"))
    b = (F.lit(n) * F.col("sty") - F.lit(sum_t) * F.col("sy")) / F.lit(n * sum_tt - sum_t * sum_t)
    a = (F.col("sy") - b * F.lit(sum_t)) / F.lit(n)
    coef = sums.select(a.alias("a"), b.alias("b"))
    future = coef.select("a", "b", F.explode(F.sequence(F.lit(n), F.lit(n + horizon - 1))).alias("t"))
    return future.select(
        (F.lit(first_year) + F.floor(F.col("t") / 12)).cast("bigint").alias("year"),
        (F.pmod(F.col("t"), F.lit(12)) + 1).cast("bigint").alias("month"),
        (F.col("a") + F.col("b") * F.col("t")).cast("double").alias("forecast"),
    )


MONTHLY_REPORT_REVISIONS_SQL = f"""
WITH {CLEAN_CTE},
dated AS (SELECT CAST(date_trunc('month', teleport_date) AS DATE) AS trip_month, teleport_id,
                 CAST(date_trunc('month', timezone('UTC', recorded_at)) AS DATE) AS log_month FROM clean),
months AS (SELECT DISTINCT trip_month, log_month FROM dated)
SELECT m.trip_month, m.log_month, count(DISTINCT d.teleport_id) AS teleports, count(*) AS legs
FROM months m JOIN dated d ON d.trip_month = m.trip_month AND d.log_month <= m.log_month
GROUP BY 1, 2
"""


def monthly_report_revisions(legs: DataFrame) -> DataFrame:
    """How each month's count stood after each month of logging: trip_month, log_month, teleports, legs.

    Both figures are running totals up to the end of ``log_month`` (UTC).  A trip
    enters its month's count with its first leg to be logged.
    """
    log_day = F.date_from_unix_date(utc_day_number("recorded_at").cast("int"))
    dated = legs.select(F.trunc("teleport_date", "month").alias("trip_month"),
                        F.trunc(log_day, "month").alias("log_month"), "teleport_id")
    added = (dated.groupBy("trip_month", "teleport_id", "log_month").agg(F.count(F.lit(1)).alias("legs"))
             .withColumn("first", F.min("log_month").over(Window.partitionBy("trip_month", "teleport_id")))
             .groupBy("trip_month", "log_month")
             .agg(F.count_if(F.col("first") == F.col("log_month")).alias("teleports"),
                  F.sum("legs").alias("legs")))
    so_far = Window.partitionBy("trip_month").orderBy("log_month")
    return added.select("trip_month", "log_month",
                        *[F.sum(c).over(so_far).alias(c) for c in ("teleports", "legs")])
