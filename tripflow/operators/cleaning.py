"""Dropping rows that carry parse sentinels, and exact de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import is_clean_leg

CLEAN_TELEPORTS_SQL = """
SELECT * FROM teleports
WHERE passenger_id >= 0 AND teleport_id >= 0 AND teleport_date > DATE '1970-01-01'
"""

CLEAN_PASSENGERS_SQL = "SELECT * FROM passengers WHERE passenger_id >= 0"

DEDUPE_TELEPORTS_SQL = "SELECT DISTINCT * FROM teleports"

# Clean legs as a common table expression shared by the SQL statements below and elsewhere.
CLEAN_CTE = f"clean AS ({CLEAN_TELEPORTS_SQL.strip()})"


def clean_teleports(teleports: DataFrame) -> DataFrame:
    """Keep legs with both ids >= 0 and a date after 1970-01-01, unchanged.

    The predicate is on stored columns, so it is pushed into the Parquet scan.
    """
    return teleports.where(is_clean_leg())


def clean_passengers(passengers: DataFrame) -> DataFrame:
    """Keep name rows with a non-negative id; names are not touched."""
    return passengers.where(F.col("passenger_id") >= 0)


def dedupe_teleports(teleports: DataFrame) -> DataFrame:
    """One copy of each distinct row, nulls comparing equal.

    Partial de-duplication runs before the shuffle, so exact repeats
    collapse map-side.
    """
    return teleports.dropDuplicates()
