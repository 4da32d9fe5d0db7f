"""Results do not depend on row order or partitioning (random inputs, checked by Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import TELEPORT_DDL, sorted_rows
from tripflow.operators import calendar, pairs, paths

COUNTRIES = st.sampled_from(["zz", "ZZ", "fr", "us", " zz", None])
LEG = st.tuples(st.integers(1, 6), st.integers(1, 8), COUNTRIES, COUNTRIES, st.integers(0, 40))


def _frame(spark, rows, parts):
    data = [(p, t, o, d, dt.date(2020, 1, 1) + dt.timedelta(days=k), dt.datetime(2020, 3, 1))
            for p, t, o, d, k in rows]
    return spark.createDataFrame(data, TELEPORT_DDL).repartition(parts)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(LEG, min_size=1, max_size=25), parts=st.integers(1, 5))
def test_order_and_partitioning_do_not_matter(spark, rows, parts):
    a = _frame(spark, rows, 1)
    b = _frame(spark, list(reversed(rows)), parts)
    for op in (paths.longest_runs, paths.travel_paths, pairs.frequent_companions,
               pairs.raw_companion_pairs, calendar.monthly_teleports):
        assert sorted_rows(op(a)) == sorted_rows(op(b))
