import numpy as np

from tests.helpers import legs, rows_of, sorted_rows
from tripflow.operators import calendar, cleaning


def test_monthly_distinct_trips(spark):
    """Fellow passengers of a trip add nothing; other trips of the month do."""
    t = legs(spark, [(p, 40, "no", "pt", "1999-07-04") for p in (3, 8, 9)]
             + [(3, 41, "pt", "no", "1999-07-30"), (8, 42, "pt", "is", "1999-12-24")])
    assert sorted_rows(calendar.monthly_teleports(t)) == [(7, 2), (12, 1)]


def test_trip_in_two_months_counts_in_both(spark):
    """Rows of trip 50 disagree on its date."""
    t = legs(spark, [(3, 50, "no", "pt", "1996-09-30"), (8, 50, "no", "pt", "1996-10-02"),
                     (9, 51, "no", "pt", "1996-10-05")])
    assert sorted_rows(calendar.monthly_teleports(t)) == [(9, 1), (10, 2)]
    # Each trip once, in the month of its earliest date.
    assert sorted_rows(calendar.monthly_teleports_first_date(t)) == [(9, 1), (10, 1)]


def test_year_is_ignored_but_kept_apart_by_year(spark):
    t = legs(spark, [(1, 1, "a", "b", "1997-01-05"), (2, 2, "a", "b", "1998-01-05")])
    assert sorted_rows(calendar.monthly_teleports(t)) == [(1, 2)]
    assert sorted_rows(calendar.monthly_teleports_by_year(t)) == [(1997, 1, 1), (1998, 1, 1)]


def test_cleaning_drops_sentinels(spark):
    t = legs(spark, [(-1, 1, "a", "b", "2024-01-01"), (1, -1, "a", "b", "2024-01-01"),
                     (1, 2, "a", "b", "1970-01-01"), (0, 0, None, None, "1970-01-02"),
                     (-7, 3, "a", "b", "2024-01-01")])
    assert [r[:2] for r in rows_of(cleaning.clean_teleports(t))] == [(0, 0)]


def test_forecast_matches_least_squares(spark):
    rows, counts = [], {}
    tid = 0
    for t in range(0, 96, 7):
        y, m = 1995 + t // 12, t % 12 + 1
        for _ in range(t % 5 + 1):
            tid += 1
            rows.append((1, tid, "a", "b", f"{y}-{m:02d}-03"))
        counts[t] = t % 5 + 1
    ys = np.array([counts.get(t, 0) for t in range(96)], dtype=float)
    b, a = np.polyfit(np.arange(96), ys, 1)
    got = sorted_rows(calendar.trip_volume_forecast(legs(spark, rows)))
    assert [(r[0], r[1]) for r in got] == [(2003, m) for m in range(1, 13)]
    for r, t in zip(got, range(96, 108)):
        assert abs(r[2] - (a + b * t)) < 1e-9
