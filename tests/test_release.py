from collections import Counter, defaultdict

from tests.helpers import legs, sorted_rows
from tripflow.operators import trips
from tripflow.plans import batch, loads
from tripflow.sources import tables


def test_legs_are_told_as_exactly_as_crowds_allow(spark, scratch):
    day = [(p, 1, "NO", "pt", "1999-03-05") for p in range(3)]
    month = [(p, 2, "no", None, f"1999-04-0{p + 1}") for p in range(3)]
    year = [(p, 3, "is", "no", f"1999-0{p + 1}-01") for p in range(3)]
    # A passenger's repeated legs are no crowd; the last one is withheld.
    rest = [(1, 4, "zz", "fr", "1999-05-01"), (2, 5, "ZZ", "de", "1999-05-01"), (3, 6, "zz", "n/a", "1999-06-01"),
            (1, 4, "zz", "fr", "1999-05-01"), (5, 7, "zz", "fr", "1998-05-01")]
    loads.write_released_log(legs(spark, day + month + year + rest), scratch, least=3)
    found = spark.read.parquet(f"{scratch}/legs")
    assert Counter(tuple(r)[1:] for r in found.collect()) == {
        ("1999-03-05", "no", "pt", 1): 3, ("1999-04", "no", None, 2): 3, ("1999", "is", "no", 3): 3,
        ("1999", "zz", "abroad", 4): 4}
    assert sorted_rows(spark.read.parquet(f"{scratch}/summary")) == [(None, 1), (1, 3), (2, 3), (3, 3), (4, 4)]


def test_no_released_crowd_is_small(spark, small_dir):
    crowds = defaultdict(set)
    for r in loads.release_trip_log(spark, small_dir).collect():
        crowds[tuple(r)[1:]].add(r.passenger_id)
    assert crowds and min(map(len, crowds.values())) >= 5


def test_unlogged_moves(spark, small_dir):
    legs_ = batch.clean_teleports(spark, small_dir)
    trip = {r.teleport_id: r for r in trips.conform_trips(legs_).collect()}
    own = defaultdict(set)
    for r in legs_.collect():
        own[r.passenger_id].add((trip[r.teleport_id].teleport_date, r.teleport_id))
    moves = defaultdict(list)
    for p, taken in own.items():
        order = [trip[t] for _, t in sorted(taken)]
        for a, b in zip(order, order[1:]):
            if a.destination and b.origin and a.destination != b.origin:
                moves[a.destination, b.origin].append(p)
    assert sorted_rows(batch.unlogged_moves(spark, small_dir)) == sorted(
        (*pair, len(who), len(set(who))) for pair, who in moves.items())
