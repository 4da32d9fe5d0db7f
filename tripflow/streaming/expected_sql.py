"""SQL stating the final results of the stream jobs (DuckDB dialect).

A stream job's result, once every row has been read, must equal these
batch queries over the whole trip table.
"""

_CLEAN = """clean AS (SELECT * FROM teleports
  WHERE passenger_id >= 0 AND teleport_id >= 0 AND teleport_date > DATE '1970-01-01')"""

_LATE = "epoch_us(recorded_at) >= (epoch(teleport_date::TIMESTAMP)::BIGINT + 7 * 86400) * 1000000"

DAILY_LEGS_SQL = f"""
WITH {_CLEAN}
SELECT teleport_date, count(*) AS legs, count(DISTINCT teleport_id) AS teleports
FROM clean WHERE NOT ({_LATE}) GROUP BY teleport_date
"""

LATE_LEGS_SQL = f"""
WITH {_CLEAN}
SELECT *, (CAST(timezone('UTC', recorded_at) AS DATE) - teleport_date)::BIGINT AS delay_days
FROM clean WHERE {_LATE}
"""

FIRST_ARRIVALS_SQL = f"""
WITH {_CLEAN},
ranked AS (SELECT *, row_number() OVER (PARTITION BY passenger_id, teleport_id
             ORDER BY recorded_at, teleport_date, origin NULLS FIRST, destination NULLS FIRST) AS r
           FROM clean)
SELECT passenger_id, teleport_id, origin, destination, teleport_date, recorded_at
FROM ranked WHERE r = 1
"""

FREQUENT_PASSENGERS_SQL = f"""
WITH {_CLEAN}
SELECT passenger_id, count(DISTINCT teleport_id) AS teleports FROM clean
GROUP BY passenger_id ORDER BY teleports DESC, passenger_id LIMIT 100
"""

ARRIVALS_PER_HOUR_SQL = f"""
SELECT to_timestamp(epoch_us(recorded_at) // 3600000000 * 3600) AS window_start,
       count(*) AS rows,
       count(*) FILTER (WHERE passenger_id >= 0 AND teleport_id >= 0
                        AND teleport_date > DATE '1970-01-01') AS clean,
       count(*) FILTER (WHERE passenger_id >= 0 AND teleport_id >= 0
                        AND teleport_date > DATE '1970-01-01' AND {_LATE}) AS late
FROM teleports GROUP BY 1
"""
