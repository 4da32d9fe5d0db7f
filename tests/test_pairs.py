import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import legs, names, rows_of, sorted_rows
from tripflow import session
from tripflow.operators import frequency, pairs


def _trips(spark, manifest, dates=None):
    rows = []
    for tid, people in manifest.items():
        day = (dates or {}).get(tid, "2024-01-01")
        rows += [(p, tid, "a", "b", day) for p in people]
    return legs(spark, rows)


def test_only_pairs_above_the_threshold(spark):
    """10 and 20 share five trips, 20 and 30 four, 10 and 30 three."""
    t = _trips(spark, {1: [20, 10, 30], 2: [30, 20, 10], 3: [10, 30, 20], 4: [20, 10], 5: [10, 20],
                       6: [30, 20], 7: [10], 8: [30]})
    assert sorted_rows(pairs.frequent_companions(t)) == [(10, 20, 5), (20, 30, 4)]
    assert sorted_rows(pairs.frequent_companions(t, min_count=5)) == [(10, 20, 5)]


def test_repeated_passenger_pairs_by_position(spark):
    t = _trips(spark, {1: [1, 1, 2]})
    assert sorted_rows(pairs.frequent_companions(t, min_count=1)) == [(1, 1, 1), (1, 2, 2)]
    assert sorted_rows(pairs.companions_no_self_pairs(t, min_count=1)) == [(1, 2, 2)]
    assert sorted_rows(pairs.raw_companion_pairs(t)) == [(1, 1, 1), (1, 1, 2), (1, 1, 2)]


def test_raw_pairs_count_is_n_choose_2(spark):
    rnd = random.Random(3)
    manifest = {tid: [rnd.randint(1, 6) for _ in range(rnd.randint(1, 7))] for tid in range(30)}
    t = _trips(spark, manifest)
    raw = rows_of(pairs.raw_companion_pairs(t))
    expected = []
    for tid, people in manifest.items():
        for a, b in itertools.combinations(people, 2):
            expected.append((tid, min(a, b), max(a, b)))
    assert sorted(raw) == sorted(expected)
    sizes = {r[0]: (r[1], r[2]) for r in rows_of(pairs.trip_size_distribution(t))}
    for size, (n, p) in sizes.items():
        assert p == n * size * (size - 1) // 2


def test_large_trips_are_paired_by_many_tasks(spark):
    n = 3 * pairs.BLOCK + 7
    t = _trips(spark, {1: range(n), 2: [5, 5, 900]})
    weights = pairs.pair_weights(t).withColumn("task", F.spark_partition_id())
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = weights.where("teleport_id = 1").agg(
            F.count("*"), F.count_distinct("passenger_id_1", "passenger_id_2"),
            F.count_distinct("task"), F.max(F.expr("passenger_id_1 >= passenger_id_2"))).first()
    finally:
        spark.conf.set(merging, "true")
    assert tuple(found)[:2] == (n * (n - 1) // 2,) * 2 and found[2] > 2 and found[3] is False


def test_between_dates(spark):
    """Both ends of the range count; trips outside it lower the pair's number."""
    days = {1: "1999-05-31", 2: "1999-06-01", 3: "1999-06-10", 4: "1999-06-30", 5: "1999-07-01"}
    t = _trips(spark, {n: [10, 20] if n in (1, 3) else [10, 20, 30] for n in days}, days)
    june = dt.date(1999, 6, 1), dt.date(1999, 6, 30)
    assert sorted_rows(pairs.companions_between_dates(t, 3, *june)) == [(10, 20, 3, *june)]
    assert sorted_rows(pairs.companions_between_dates(t, 2, *june)) == [
        (10, 20, 3, *june), (10, 30, 2, *june), (20, 30, 2, *june)]


def test_trip_is_id_and_date(spark):
    t = legs(spark, [(1, 7, "a", "b", "2024-01-01"), (2, 7, "a", "b", "2024-01-02")])
    assert sorted_rows(pairs.frequent_companions(t, 1)) == [(1, 2, 1)]
    assert rows_of(pairs.companions_between_dates(t, 1, dt.date(2024, 1, 1),
                                                  dt.date(2024, 12, 31))) == []


def test_invalid_range_parameters(spark):
    t = _trips(spark, {1: [1, 2]})
    with pytest.raises(ValueError):
        pairs.companions_between_dates(t, -1)
    with pytest.raises(ValueError):
        pairs.companions_between_dates(t, 1, dt.date(2024, 2, 1), dt.date(2024, 1, 1))


def test_per_year_splits_trips(spark):
    t = legs(spark, [(1, 5, "a", "b", "1999-12-31"), (2, 5, "a", "b", "1999-12-31"),
                     (1, 5, "a", "b", "2000-01-01"), (2, 5, "a", "b", "2000-01-01")])
    got = sorted_rows(pairs.companions_per_year(t, min_count=1))
    assert [(r[0], r[3]) for r in got] == [(1999, 1), (2000, 1)]


def test_companions_of_one_passenger(spark):
    t = _trips(spark, {i: [1, 2, 3, 9] for i in range(4)} | {10 + i: [5, 9] for i in range(4)})
    got = sorted_rows(pairs.companions_of_passenger(t, 9))
    assert got == [(1, 9, 4), (2, 9, 4), (3, 9, 4), (5, 9, 4)]


# Passenger names in this test are made up for the test.
def test_names_attached(spark):
    t = _trips(spark, {i: [1, 2] for i in range(4)})
    people = names(spark, [(1, "", None), (1, "b", "c")])
    got = rows_of(pairs.companions_with_names(pairs.frequent_companions(t),
                                              frequency.names_first_match(people)))
    assert got == [(1, 2, 4, "", None, "Unknown", "Unknown")]


def test_manifests_and_repeats(spark):
    t = legs(spark, [(2, 1, "a", "b", "2024-01-01"), (1, 1, "a", "b", "2024-01-01"),
                     (2, 1, "a", "b", "2024-01-01"), (2, 1, "a", "c", "2024-01-01")])
    assert rows_of(pairs.teleport_manifests(t)) == [(1, [1, 2, 2, 2], 4)]
    assert rows_of(pairs.repeated_boardings(t)) == [(1, 2, 3, 2)]
    assert rows_of(pairs.inconsistent_teleports(t)) == [(1, 1, 2, 4)]


def test_more_pairs_are_dealt_to_more_tasks(spark, monkeypatch):
    t = legs(spark, [(p, trip, "aa", "zz", "2020-01-01") for trip in range(100) for p in range(12)])
    few = pairs.pair_weights(t).rdd.getNumPartitions()
    monkeypatch.setattr(pairs, "TASK_PAIRS", 100)
    w = pairs.pair_weights(t)
    assert w.rdd.getNumPartitions() == 72 > few
    assert w.count() == 100 * 12 * 11 // 2


@pytest.mark.parametrize("count", [
    pairs.companion_edges, pairs.frequent_companions, pairs.companions_no_self_pairs,
    pairs.companions_between_dates, pairs.companions_per_year])
def test_more_pairs_are_added_up_by_more_tasks(spark, monkeypatch, count):
    t = _trips(spark, {trip: range(100) for trip in range(4)}, {trip: "1997-01-01" for trip in range(4)})
    monkeypatch.setattr(pairs, "TASK_PAIRS", 100)
    counted = count(t)
    assert counted.rdd.getNumPartitions() > 100
    assert counted.count() == 100 * 99 / 2


def test_more_legs_are_gathered_by_more_tasks(spark, monkeypatch):
    t = _trips(spark, {trip: range(100) for trip in range(4)})
    monkeypatch.setattr(session, "TASK_ROWS", 4)
    assert pairs.trip_multiplicities(t, ["teleport_id"]).rdd.getNumPartitions() == 100
    assert pairs.companions_of_passenger(t, 7).count() == 99
