from pyspark.sql import functions as F

from tests.helpers import legs, names, rows_of, sorted_rows
from tripflow.operators import frequency

# Passenger names in these tests are made up for the test.
PEOPLE = [(70, "Liv", "Berg"), (71, "Oda", "Lie"), (73, "Nils", "Dahl"), (99, "Never", "Travelled")]
# Legs of each passenger: 70 has most legs, all on one trip; 72 and 74 have no name.
LOGGED = {70: [5, 5, 5, 5], 71: [5, 6, 7], 72: [6, 8], 73: [9, 8], 74: [9]}


def _legs(spark, pairs):
    return legs(spark, [(p, t, "no", "pt", "1999-06-06") for p, t in pairs])


def _logged(spark):
    return _legs(spark, [(p, t) for p, trips in LOGGED.items() for t in trips])


def test_unknown_names(spark):
    got = rows_of(frequency.top_passengers_unknown(_logged(spark), names(spark, PEOPLE))
                  .orderBy(F.col("teleports").desc(), "passenger_id"))
    assert got == [(70, 4, "Liv", "Berg"), (71, 3, "Oda", "Lie"), (72, 2, "Unknown", "Unknown"),
                   (73, 2, "Nils", "Dahl"), (74, 1, "Unknown", "Unknown")]


def test_inner_names(spark):
    got = sorted_rows(frequency.top_passengers_inner(_logged(spark), names(spark, PEOPLE)))
    assert got == [(70, 4, "Liv", "Berg"), (71, 3, "Oda", "Lie"), (73, 2, "Nils", "Dahl")]


def test_distinct_then_inner_join(spark):
    got = sorted_rows(frequency.top_passengers_distinct(_logged(spark), names(spark, PEOPLE)))
    assert got == [(70, 1, "Liv", "Berg"), (71, 3, "Oda", "Lie"), (73, 2, "Nils", "Dahl")]


def test_missing_name_variants_with_cut(spark):
    t = _legs(spark, [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1)])
    people = names(spark, [(2, "B", "B"), (3, "C", "C")])
    assert [r[0] for r in rows_of(frequency.top_passengers_inner(t, people, k=2))] == [2, 3]
    unknown = sorted_rows(frequency.top_passengers_unknown(t, people, k=2))
    assert unknown == [(1, 3, "Unknown", "Unknown"), (2, 2, "B", "B")]
    assert sorted_rows(frequency.top_passengers_distinct(t, people, k=2)) == [(2, 2, "B", "B")]


def test_ties_at_the_cut(spark):
    t = _legs(spark, [(p, p) for p in range(1, 102)])
    distinct = frequency.top_passengers_distinct(t, names(spark, [(p, "x", "y") for p in range(1, 102)]))
    assert sorted(r[0] for r in rows_of(distinct)) == list(range(1, 101))
    ties = rows_of(frequency.top_passengers_with_ties(t))
    assert len(ties) == 101 and {r[2] for r in ties} == {1}


def test_places_skip_after_ties(spark):
    t = _legs(spark, [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)])
    assert sorted_rows(frequency.top_passengers_with_ties(t, k=2)) == [(1, 2, 1), (2, 2, 1)]
    assert sorted_rows(frequency.top_passengers_with_ties(t, k=3)) == [(1, 2, 1), (2, 2, 1),
                                                                       (3, 1, 3)]


def test_repeated_rows_count_as_legs_not_trips(spark):
    t = _legs(spark, [(1, 1), (1, 1), (2, 1)])
    assert sorted_rows(frequency.passenger_teleport_counts(t)) == [(1, 2, 1), (2, 1, 1)]


def test_two_name_rows(spark):
    t = _legs(spark, [(1, 1)])
    people = names(spark, [(1, "Zed", "A"), (1, "Al", None), (1, "Al", "B")])
    assert len(rows_of(frequency.top_passengers_inner(t, people))) == 3
    assert rows_of(frequency.top_passengers_unknown(t, people)) == [(1, 1, "Al", None)]
    assert rows_of(frequency.names_first_match(people)) == [(1, "Al", None)]


def test_several_names_and_missing_names(spark):
    people = names(spark, [(1, "a", "b"), (1, "a", "b"), (1, "A", "b"), (2, None, "x"),
                           (2, None, "x"), (-1, "q", "r"), (-1, "s", "t")])
    assert sorted_rows(frequency.passengers_with_several_names(people)) == [(1, 2, 3)]
    t = _legs(spark, [(1, 1), (3, 1), (3, 2), (-1, 5)])
    assert sorted_rows(frequency.passengers_without_names(t.where("passenger_id >= 0"),
                                                          people)) == [(3, 2)]
