import datetime as dt
import random

from tests.helpers import legs, rows_of, sorted_rows
from tripflow import session
from tripflow.operators import paths


def brute_path(leg_rows):
    ordered = sorted(leg_rows, key=lambda l: (l[4], l[1], (l[2] is not None, l[2] or ""),
                                              (l[3] is not None, l[3] or "")))
    stops = [x for l in ordered for x in (l[2], l[3])]
    return [x for i, x in enumerate(stops) if i == 0 or x != stops[i - 1]]


def brute_run(path, home="zz"):
    best = cur = 0
    for x in path:
        if x is not None and x.lower() == home:
            cur = 0
        else:
            cur += 1
            best = max(best, cur)
    return best


def _one(spark, rows):
    t = legs(spark, [(1, i, o, d, day) for i, (o, d, day) in enumerate(rows)])
    return (rows_of(paths.travel_paths(t))[0][1], rows_of(paths.longest_runs(t))[0][1])


def test_path_cases(spark):
    """Connected legs share a stop; a gap between legs shows both; order is by date."""
    assert _one(spark, [("pt", "no", "1999-03-05"), ("is", "pt", "1999-03-01")])[0] == ["is", "pt", "no"]
    assert _one(spark, [("pt", "no", "1999-03-01"), ("is", "pt", "1999-03-05")])[0] == \
        ["pt", "no", "is", "pt"]
    assert _one(spark, [("is", "is", "1999-03-01"), ("is", "zz", "1999-03-02")])[0] == ["is", "zz"]


def test_run_cases(spark):
    """Home splits a path into stretches, and the longest counts wherever it lies."""
    def run_of(stretches):
        path = [stop for n in stretches for stop in [*(f"c{i}" for i in range(n)), "zz"]][:-1]
        rows = [(a, b, f"1999-04-{i + 1:02d}") for i, (a, b) in enumerate(zip(path, path[1:]))]
        return _one(spark, rows)[1]
    for stretches in ([5], [4, 1], [1, 4], [2, 6, 3], [0, 3, 0]):
        assert run_of(stretches) == max(stretches)


def test_decisions(spark):
    assert _one(spark, [("b", "c", "2023-01-01"), ("a", "b", "2023-01-01")]) == (["b", "c", "a", "b"], 4)
    assert _one(spark, [("fr", "us", "2023-01-01"), ("us", "fr", "2023-01-02")])[1] == 3
    assert _one(spark, [("fr", "FR", "2023-01-01")]) == (["fr", "FR"], 2)
    assert _one(spark, [("zz", "ZZ", "2023-01-01")]) == (["zz", "ZZ"], 0)
    assert _one(spark, [(None, "fr", "2023-01-01")]) == ([None, "fr"], 2)
    assert _one(spark, [("zz", "fr", "2023-01-01"), ("ja", "us", "2023-01-02")]) == \
        (["zz", "fr", "ja", "us"], 3)
    assert _one(spark, [("a", "b", "2023-01-01"), ("a", "b", "2023-01-01")]) == (["a", "b", "a", "b"], 4)


def test_same_day_legs_follow_trip_id(spark):
    t = legs(spark, [(1, 2, "b", "c", "2023-01-01"), (1, 1, "a", "b", "2023-01-01")])
    assert rows_of(paths.longest_runs(t)) == [(1, 3)]


def test_random_histories_match_brute_force(spark):
    # Random legs spread over a few days, so the day-chunked fold is exercised across days.
    rnd = random.Random(11)
    countries = ["zz", "ZZ", "fr", "us", " zz", None, "ja"]
    rows = []
    for pid in range(1, 40):
        for _ in range(rnd.randint(1, 12)):
            day = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 4))
            rows.append((pid, rnd.randint(1, 6), rnd.choice(countries), rnd.choice(countries),
                         day.isoformat()))
    t = legs(spark, rows)
    by_pid = {}
    for r in rows:
        by_pid.setdefault(r[0], []).append((r[0], r[1], r[2], r[3], dt.date.fromisoformat(r[4])))
    expected_paths = {p: brute_path(ls) for p, ls in by_pid.items()}
    assert dict(rows_of(paths.travel_paths(t))) == expected_paths
    assert dict(rows_of(paths.longest_runs(t))) == {p: brute_run(x) for p, x in expected_paths.items()}


def test_leg_history_order(spark):
    t = legs(spark, [(1, 2, None, "b", "2023-01-02"), (1, 3, "a", "b", "2023-01-01"),
                     (1, 2, "a", None, "2023-01-02")])
    hist = rows_of(paths.passenger_leg_history(t))[0][1]
    assert [(h[1], h[2], h[3]) for h in hist] == [(3, "a", "b"), (2, None, "b"), (2, "a", None)]


def test_next_destination(spark):
    t = legs(spark, [(1, 1, "a", "b", "2023-01-01"), (1, 2, "a", "c", "2023-01-02"),
                     (2, 3, "a", "c", "2023-01-01"), (2, 4, "a", "b", "2023-01-05"),
                     (3, 5, "q", "r", "2023-01-01")])
    got = sorted_rows(paths.next_destination_model(t))
    assert got == [(1, "a", "c", "b"), (2, "a", "b", "b")]


def test_profiles(spark):
    t = legs(spark, [(1, 1, "a", "b", "2023-01-01"), (1, 1, "a", "b", "2023-01-01"),
                     (1, 2, "b", None, "2023-02-01")])
    people = spark.createDataFrame([(1, "x", "y")], "passenger_id BIGINT, first_name STRING, last_name STRING")
    got = rows_of(paths.passenger_profiles(t, people))
    assert got == [(1, 3, 2, dt.date(2023, 1, 1), dt.date(2023, 2, 1), 2, 5, "x", "y")]


def test_longer_logs_are_searched_for_runs_by_more_tasks(spark, monkeypatch):
    t = legs(spark, [(p, trip, "no", "pt", f"1999-02-{trip + 1:02}") for p in range(20) for trip in range(20)])
    monkeypatch.setattr(session, "TASK_ROWS", 4)
    days = paths._chunk_summaries(t, "zz")
    assert days.rdd.getNumPartitions() == 100
    assert sorted_rows(paths.longest_runs(t)) == [(p, 40) for p in range(20)]
