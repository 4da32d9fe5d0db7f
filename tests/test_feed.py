import datetime as dt
import glob
import os

import pytest

from tests.helpers import  sorted_rows
from tripflow.sources import read_landed_feed
from tripflow.sources.csv import TELEPORT_FIELDS

LINE_DDL = ("source_file STRING, line_no BIGINT, passengerId STRING, teleportId STRING, "
            "`from` STRING, `to` STRING, date STRING")

# Made-up feed lines, including deliberately malformed ids and dates.
LINES = [
    ("teleport_feed_2004-03-01_g00.csv", 2, "+12", "007", "fr", "", "2002-10-05"),
    ("teleport_feed_2004-03-01_g00.csv", 3, "12.0", "5", "fr", "us", "2002-10-05"),
    ("teleport_feed_2004-03-01_g00.csv", 4, "12", "abc", "fr", "us", "2002-10-05"),
    ("teleport_feed_2004-03-01_g00.csv", 5, "12", "5", " fr", "us", "2002-7-5"),
    ("teleport_feed_2004-03-02_g01.csv", 2, "-12", "5", None, "us", "2002-02-30"),
    ("teleport_feed_2004-03-02_g01.csv", 3, "12", "5", "fr", "jp", "2002-10-06"),
    ("teleport_feed_2004-03-02_g01.csv", 4, "2147483648", "5", "fr", "jp", "1970-01-01"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, LINE_DDL)


def test_landed_files_bind_by_header(spark, scratch):
    root = f"{scratch}/landing"
    os.makedirs(f"{root}/source_file=a.csv")
    os.makedirs(f"{root}/source_file=b.csv")
    with open(f"{root}/source_file=a.csv/part.csv", "w") as f:
        f.write('passengerId,teleportId,from,to,date\n1,2,"f,r",us,2002-10-05\n 3,4,,x,2002-10-05\n')
    with open(f"{root}/source_file=b.csv/part.csv", "w") as f:
        f.write("date,teleportId,passengerId\n2002-10-07,9,8\n")
    os.makedirs(f"{root}/source_file=c.csv")
    with open(f"{root}/source_file=c.csv/part.csv", "w") as f:
        f.write(",".join([*(f"x{i}" for i in range(35)), *TELEPORT_FIELDS]) + "\r\n")
        f.write("," * 35 + '5,6,"two\nlines","say ""hi""",2002-10-08\r\n\r\n' + "," * 35 + '7,8,,"",\r\n')
    got = sorted_rows(read_landed_feed(spark, root, TELEPORT_FIELDS))
    assert got == [("a.csv", 2, "1", "2", "f,r", "us", "2002-10-05"),
                   ("a.csv", 3, " 3", "4", None, "x", "2002-10-05"),
                   ("b.csv", 2, "8", "9", None, None, "2002-10-07"),
                   ("c.csv", 2, "5", "6", "two\nlines", 'say "hi"', "2002-10-08"),
                   ("c.csv", 5, "7", "8", None, "", None)]
