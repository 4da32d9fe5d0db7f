import datetime as dt
import os

import pytest

from tests.helpers import legs, names, rows_of, sorted_rows
from tripflow.plans import reports
from tripflow.sources import (read_passengers_csv, read_report_lines, read_teleports_csv,
                              write_report)


def _lines(spark, path):
    return [r[1] for r in rows_of(read_report_lines(spark, path).orderBy("line_no"))]


def test_monthly_report_lines_and_existing_folder(spark, scratch):
    t = legs(spark, [(5, 70, "no", "pt", "1998-12-31"), (5, 71, "pt", "zz", "1999-12-02"),
                     (8, 72, "is", "no", "1996-03-09"), (8, 73, "no", "is", "2001-10-30")])
    path = f"{scratch}/monthly"
    reports.write_monthly_report(t, path)
    assert _lines(spark, path) == ["Month,Number of Teleports", "3,1", "10,1", "12,2"]
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    with pytest.raises(Exception):
        reports.write_monthly_report(t, path)


def test_empty_pairs_report_keeps_header(spark, scratch):
    path = f"{scratch}/pairs"
    reports.write_pairs_range_report(legs(spark, [(4, 9, "no", "pt", "1997-02-03")]), path)
    assert _lines(spark, path) == [
        "Passenger 1 ID,Passenger 2 ID,Number of Teleports together,From,To"]


def test_pairs_report_order_and_dates(spark, scratch):
    """The most frequent pair first; equal counts by id, as numbers and not as text."""
    shared = {(20, 3): [2, 5, 9, 11], (7, 3): [1, 6, 8], (100, 9): [3, 4, 12]}
    rows = [(p, 1000 * p1 + month, "no", "pt", f"1997-{month:02d}-15")
            for (p1, p2), months in shared.items() for month in months for p in (p1, p2)]
    for single_file in (True, False):
        path = f"{scratch}/pairs-{single_file}"
        reports.write_pairs_range_report(legs(spark, rows), path, single_file=single_file)
        assert _lines(spark, path)[1:] == [
            "3,20,4,1997-02-15,1997-11-15", "3,7,3,1997-01-15,1997-08-15",
            "9,100,3,1997-03-15,1997-12-15"]


def test_long_reports_are_parts_in_order(spark, scratch):
    rows = spark.range(5000).selectExpr("id % 97 AS a", "id AS b")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")   # so few rows would otherwise become one part
    try:
        write_report(rows, f"{scratch}/long", ["A", "B"], ["-a", "b"], single_file=False)
    finally:
        spark.conf.set(merging, "true")
    assert len([f for f in os.listdir(f"{scratch}/long") if f.endswith(".csv")]) > 1
    numbered = sorted_rows(read_report_lines(spark, f"{scratch}/long"))
    wanted = sorted(((i % 97, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
    assert numbered == list(enumerate(["A,B", *(f"{a},{b}" for a, b in wanted)], 1))


# Passenger names in this test are made up for the test.
def test_frequent_reports_keep_names_exactly(spark, scratch):
    t = legs(spark, [(p, 10 * p + i, "no", "pt", "1999-05-05") for p in range(1, 6) for i in range(p)])
    people = names(spark, [(5, "  Ida ", 'van "Bo"'), (4, "Åse, jr", None), (3, "", "Ødegård")])
    for missing, header, rest in (
            ("skip", "Passenger,Number of Teleports,First name,Last name", []),
            ("unknown", "Passenger,Number of Teleports,First name,Last name",
             ["2,2,Unknown,Unknown", "1,1,Unknown,Unknown"]),
            ("drop", "Passenger ID,Number of Teleports,First Name,Last Name", [])):
        path = f"{scratch}/{missing}"
        reports.write_frequent_report(t, people, path, missing)
        assert _lines(spark, path) == [header, '5,5,  Ida ,"van ""Bo"""', '4,4,"Åse, jr",',
                                       '3,3,"",Ødegård', *rest]


# Passenger names in this test are made up for the test.
def test_report_suite_writes_six_reports(spark, scratch):
    t = legs(spark, [(31, 5, "zz", "no", "2000-08-19"), (32, 6, "is", "pt", "2000-02-07")])
    written = reports.run_reports(t, names(spark, [(31, "Liv", "Berg")]), scratch)
    assert [os.path.basename(w) for w in written] == reports.REPORTS
    assert _lines(spark, written[0]) == ["Month,Number of Teleports", "2,1", "8,1"]
    assert _lines(spark, written[4]) == [
        "Passenger 1 ID,Passenger 2 ID,Number of Teleports together"]
    assert _lines(spark, written[3]) == ["Passenger ID,Longest Run", "32,2", "31,1"]


def test_csv_files_bind_by_their_own_headers(spark, scratch):
    # The CSV rows and names below are made up for the test.
    folder = f"{scratch}/trips"
    os.makedirs(folder)
    for name, text in (("a.csv", "teleportId,passengerId,date\n1,2,1999-01-01\nx,3,1999-01-02\n4,5,bad\n"),
                       ("b.csv", "passengerId,to,seat,teleportId,date\n"
                                 '7,"new\nport",12,8,1999-01-03\n')):
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    assert sorted_rows(read_teleports_csv(spark, folder)) == [
        (2, 1, None, None, dt.date(1999, 1, 1)), (7, 8, None, "new\nport", dt.date(1999, 1, 3))]
    assert read_teleports_csv(spark, folder, clean=False).count() == 4
    people = f"{scratch}/people.csv"
    with open(people, "w") as f:
        f.write('lastName,passengerId,firstName\n"Lie, jr",6, Tor\n"",-1,x\n')
    assert rows_of(read_passengers_csv(spark, people)) == [(6, " Tor", "Lie, jr")]


def test_report_jobs_write_reports(spark, small_dir):
    from tripflow.session import checkpoint_root
    got = reports.monthly_teleports_report(spark, small_dir)
    assert got.columns == ["month", "teleports"]
    root = f"{checkpoint_root(spark)}/tripflow"
    folders = [f for f in os.listdir(root.removeprefix("file:")) if f.startswith("monthly-")]
    newest = max(folders, key=lambda f: os.path.getmtime(f"{root.removeprefix('file:')}/{f}"))
    lines = _lines(spark, f"{root}/{newest}/report")
    assert lines[0] == "Month,Number of Teleports" and len(lines) == got.count() + 1
