import itertools
import random
import re
from collections import defaultdict

import pytest

from tests.helpers import names as people_table
from tests.helpers import sorted_rows
from tripflow.operators import names
from tripflow.plans import loads
from tripflow.sources import tables


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        if min(row) > 2:
            return 3
    return row[-1]


def similar(people):
    """The same by comparing all pairs of names."""
    borne = defaultdict(set)
    for p, *parts in people:
        name = re.sub(" +", " ", " ".join(x or "" for x in parts).lower()).strip(" ")
        if name and p >= 0:
            borne[name].add(p)
    found = []
    for a, b in itertools.combinations_with_replacement(sorted(borne), 2):
        if abs(len(a) - len(b)) < 3 and (n := edits(a, b)) < 3 and len(borne[a] | borne[b]) > 1:
            found.append((a, b, n, len(borne[a]), len(borne[b])))
    return sorted(found)


def test_similar_names_equal_comparing_all(spark):
    draw = random.Random(4)
    long = "maximiliane-von-der-hohen-"
    people = [(draw.randrange(90), draw.choice(["", None, " Ann", "ANNA", "Éa", "e", long]),
               "".join(draw.choice("abé ") for _ in range(draw.randrange(7)))) for _ in range(160)]
    people += [(-1, "Ann", "a"), (200, long + "x" * 40, "q"), (201, long + "x" * 39, "qr"),
               (202, "x" + long[:-1] + "x" * 40, "q"), (203, "日本", "語"), (204, "日", "語")]
    assert sorted_rows(names.similar_names(names.bearers(people_table(spark, people)))) == similar(people)


def test_names_unlike_all_others_are_not_compared(spark, scratch, monkeypatch):
    monkeypatch.setattr(names, "work_dir", lambda *_: scratch + "/shared")
    people = [(1, "Anna", "Berg"), (2, "Ana", "Borg"), (3, "Wilhelmine", "Quast"), (4, "Otto", "Zyx")]
    found = sorted_rows(names.similar_names(names.bearers(people_table(spark, people))))
    assert found == [("ana borg", "anna berg", 2, 1, 1)]
    assert {r.name for r in spark.read.parquet(scratch + "/shared").collect()} == {"anna berg", "ana borg"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_names_job(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    people = [tuple(r) for r in tables.passengers(spark, path).collect()]
    assert sorted_rows(loads.similar_names(spark, path)) == similar(people)
