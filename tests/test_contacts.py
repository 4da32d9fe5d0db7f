import datetime as dt
import random
from collections import defaultdict

import pytest

from tests.helpers import d, legs, sorted_rows
from tripflow.operators import contacts
from tripflow.plans import loads
from tripflow.sources import tables

START = dt.date(1997, 1, 1)


def day_by_day(rows, start=START, source=None):
    """The same by walking through the days; ``rows`` are (passenger, trip, date)."""
    days = defaultdict(lambda: defaultdict(set))
    for p, trip, date in rows:
        if date >= start:
            days[date][trip].add(p)
    people = {p for trips in days.values() for on in trips.values() for p in on}
    source = max(people) if source is None else source
    reached, result = {source}, []
    for date in sorted(days):
        today = {}
        for trip, on in sorted(days[date].items()):
            if on & reached:
                for p in on - reached:
                    today.setdefault(p, trip)
        result += [(p, date, trip) for p, trip in today.items()]
        reached |= set(today)
    return sorted(result)


def test_nothing_is_passed_on_within_a_day(spark):
    t = legs(spark, [(9, 1, "a", "b", "1997-01-01"), (5, 1, "a", "b", "1997-01-01"),
                     (5, 2, "b", "c", "1997-01-01"), (4, 2, "b", "c", "1997-01-01"),
                     (5, 3, "b", "c", "1997-01-05"), (4, 3, "b", "c", "1997-01-05"),
                     (9, 7, "b", "c", "1996-12-31"), (3, 7, "b", "c", "1996-12-31"),
                     (4, 7, "b", "c", "1997-01-04"), (2, 7, "b", "c", "1997-01-04")])
    assert sorted_rows(contacts.trace_contacts(t)) == [
        (4, d("1997-01-05"), 3), (5, d("1997-01-01"), 1)]
    assert sorted_rows(contacts.trace_contacts(t, source=2)) == [
        (4, d("1997-01-04"), 7), (5, d("1997-01-05"), 3)]


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_walk_through_the_days(spark, seed):
    draw = random.Random(seed)
    rows = [(draw.randrange(60), draw.randrange(70),
             START + dt.timedelta(days=draw.randrange(-5, 90))) for _ in range(220)]
    t = legs(spark, [(p, trip, "a", "b", str(day)) for p, trip, day in rows])
    assert sorted_rows(contacts.trace_contacts(t)) == day_by_day(rows)


def test_no_legs(spark):
    assert contacts.trace_contacts(legs(spark, [])).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_job(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [(r.passenger_id, r.teleport_id, r.teleport_date)
            for r in tables.teleports(spark, path).collect()
            if r.passenger_id >= 0 and r.teleport_id >= 0 and r.teleport_date > dt.date(1970, 1, 1)]
    assert sorted_rows(loads.trace_contacts(spark, path)) == day_by_day(rows)
