import itertools
import random
from collections import defaultdict

import pytest

from tests.helpers import legs, sorted_rows
from tripflow.operators import parties
from tripflow.plans import loads
from tripflow.sources import tables


def brute_force(rows, least):
    """Whoever was on all trips of some set of trips, for the sets that matter."""
    aboard = defaultdict(set)
    for p, trip in rows:
        aboard[trip].add(p)
    # Intersections of trips, closed under further intersection, are all the parties there can be.
    groups = set()
    for on in aboard.values():
        groups |= {frozenset(on & g) for g in groups} | {frozenset(on)}
    found = []
    for group in groups:
        trips = [on for on in aboard.values() if group <= on]
        if len(group) > 1 and len(trips) >= least:
            found.append((sorted(group), len(trips)))
    return sorted(found)


@pytest.mark.parametrize("seed, least", [(0, 2), (1, 4)])
def test_equals_brute_force(spark, seed, least):
    draw = random.Random(seed)
    rows = [(p, trip) for trip in range(13) for p in draw.sample(range(9), draw.randrange(1, 8))]
    t = legs(spark, [(p, trip, "a", "b", "1997-01-01") for p, trip in rows + rows[:20]])
    assert sorted_rows(parties.travel_parties(t, least)) == brute_force(rows, least)


def test_the_largest_groups(spark):
    trips = {1: "abc", 2: "abc", 3: "abcd", 4: "abc", 5: "ab", 6: "d"}
    t = legs(spark, [(ord(p), trip, "a", "b", "1997-01-01") for trip, on in trips.items() for p in on])
    assert sorted_rows(parties.travel_parties(t)) == [([97, 98], 5), ([97, 98, 99], 4)]
    assert parties.travel_parties(legs(spark, [])).collect() == []


def test_passing_acquaintances_cost_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(parties, "work_dir", lambda *_: scratch + "/parties")
    # Everybody meets everybody once or twice, but only 0 and 1 travel together again and again.
    rows = [(p, 10 * p + q) for p in range(9) for q in range(p)] + [(q, 10 * p + q) for p in range(9) for q in range(p)]
    rows += [(p, 100 + trip) for p in (0, 1) for trip in range(4)]
    t = legs(spark, [(p, trip, "a", "b", "1997-01-01") for p, trip in rows])
    assert sorted_rows(parties.travel_parties(t)) == [([0, 1], 5)]
    followed = spark.read.parquet(f"{scratch}/parties/added")
    assert {r.core for r in followed.select("core").distinct().collect()} == {0, 1}


def test_job(spark, small_dir):
    aboard = defaultdict(set)
    for r in tables.teleports(spark, small_dir).collect():
        if r.passenger_id >= 0 and r.teleport_id >= 0 and r.teleport_date.year > 1970:
            aboard[r.passenger_id].add(r.teleport_id)
    found = loads.travel_parties(spark, small_dir).collect()
    assert len({tuple(r.passengers) for r in found}) == len(found)
    for r in found:
        trips = set.intersection(*(aboard[p] for p in r.passengers))
        assert len(trips) == r.teleports >= 4
        assert not any(trips <= own for p, own in aboard.items() if p not in r.passengers)
    together = {pair for r in found for pair in itertools.combinations(r.passengers, 2)}
    often = {p: own for p, own in aboard.items() if len(own) >= 4}
    assert together == {(a, b) for a, b in itertools.combinations(sorted(often), 2)
                        if len(often[a] & often[b]) >= 4}
