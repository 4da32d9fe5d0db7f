import os

import pytest

from tests.helpers import sorted_rows
from tripflow.sources import csv, read_passengers_csv
from tripflow.sources.csv import PASSENGER_FIELDS, read_csv_by_header

NAMES = ["with space.csv", "ex[1].csv", "a%20b.csv", "plus+{x}?.csv"]


def test_files_of_any_name(spark, scratch):
    for i, name in enumerate(NAMES):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(f"firstName,passengerId\nFirst {i},{i}\n")
    assert sorted_rows(read_passengers_csv(spark, scratch)) == [(i, f"First {i}", None) for i in range(4)]
    assert sorted_rows(read_passengers_csv(spark, f"{scratch}/ex[1].csv")) == [(1, "First 1", None)]


@pytest.mark.parametrize("spans", [False, True])
def test_only_records_with_line_breaks_keep_a_file_whole(spark, scratch, spans):
    with open(f"{scratch}/long.csv", "w") as f:
        f.write("passengerId,firstName,lastName\n")
        f.writelines(f'{i},"a ""b""",c\n' for i in range(20_000))
        f.write('20000,"two\nlines",c\n' if spans else "20000,one line,c\n")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "50000")
    try:
        rows = read_csv_by_header(spark, scratch, PASSENGER_FIELDS)
        assert (rows.rdd.getNumPartitions() > 3) != spans
        assert rows.count() == 20_001
        assert rows.where('firstName = \'a "b"\'').count() == 20_000
    finally:
        spark.conf.set(size, before)


def test_headers_are_found_without_sorting_lines(spark, scratch):
    for name, header in [("a", "x,y"), ("b", "y,x"), ("c", "x,y")]:
        with open(os.path.join(scratch, name), "w") as f:
            f.write(f"{header}\n1,2\n0,0\n")
    found = csv._headers(spark, scratch)
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(len(files) for files, _ in csv._files_by_header(spark, scratch)) == [1, 2]
