import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TELEPORT_DDL = ("passenger_id BIGINT, teleport_id BIGINT, origin STRING, destination STRING, "
                "teleport_date DATE, recorded_at TIMESTAMP")
PASSENGER_DDL = "passenger_id BIGINT, first_name STRING, last_name STRING"


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def legs(spark: SparkSession, rows) -> DataFrame:
    """Trip rows from (passenger, trip, origin, destination, date-text[, recorded-text])."""
    out = []
    for r in rows:
        pid, tid, o, de, day = r[:5]
        rec = dt.datetime.fromisoformat(r[5]) if len(r) > 5 else dt.datetime.fromisoformat(day)
        out.append((pid, tid, o, de, d(day), rec))
    return spark.createDataFrame(out, TELEPORT_DDL)


def names(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, PASSENGER_DDL)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(rows_of(df), key=lambda r: tuple((x is not None, x if x is not None else 0)
                                                   for x in r))
