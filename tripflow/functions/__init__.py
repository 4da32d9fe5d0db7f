"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date that stands for "could not be parsed".
EPOCH = dt.date(1970, 1, 1)
# The home country of the path analyses.
HOME = "zz"
# Strict integer text: optional sign, ASCII digits only, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Strict date text: four-digit year, two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Strict 32-bit integer parse as BIGINT; anything else, null included, gives -1."""
    c = _col(c)
    parsed = F.when(c.rlike(INT_PATTERN), c.try_cast("int"))
    return F.coalesce(parsed, F.lit(-1)).cast("bigint")


def parse_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` parse of a real calendar day; anything else gives 1970-01-01."""
    c = _col(c)
    parsed = F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(parsed, F.lit(EPOCH))


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes null; every other text is kept exactly."""
    c = _col(c)
    return F.when(c != "", c)


def month_of(c: Column | str) -> Column:
    """Month of the year, 1 to 12, as BIGINT."""
    return F.month(_col(c)).cast("bigint")


def year_of(c: Column | str) -> Column:
    return F.year(_col(c)).cast("bigint")


def format_date(c: Column | str) -> Column:
    """ISO text of a date; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def is_clean_leg(passenger_id: str = "passenger_id", teleport_id: str = "teleport_id",
                 teleport_date: str = "teleport_date") -> Column:
    """A leg is clean when both ids are non-negative and the date is after 1970-01-01."""
    return ((F.col(passenger_id) >= 0) & (F.col(teleport_id) >= 0)
            & (F.col(teleport_date) > F.lit(EPOCH)))


def is_home(c: Column | str, home: str = HOME) -> Column:
    """True when the lower-cased text equals the home code; null is never home."""
    return F.coalesce(F.lower(_col(c)) == F.lit(home.lower()), F.lit(False))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of a timestamp (any session zone)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def is_late(recorded_at: Column | str, teleport_date: Column | str, days: int = 7) -> Column:
    """True when the row reached the log ``days`` or more after 00:00 UTC of its trip day."""
    due = (F.unix_date(_col(teleport_date)).cast("bigint") + F.lit(days)) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(_col(recorded_at)) >= due


def delay_days(recorded_at: Column | str, teleport_date: Column | str) -> Column:
    """Whole days from the trip day to the UTC calendar date of arrival."""
    return utc_day_number(recorded_at) - F.unix_date(_col(teleport_date)).cast("bigint")


def utc_midnight(d: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(86400))
