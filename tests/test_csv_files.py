"""Spark's CSV reader on hand-made landing files: header by name, quotes, blanks, bad lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from dimtrail.sources import csv_files

TYPES = {"id": T.StringType(), "name": T.StringType(), "n": T.IntegerType(), "since": T.DateType()}


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        f.write(text)


def test_reads_by_header_name_and_flags_bad_lines(spark, scratch):
    # Made-up landing file for the test: mark, CRLF, quotes, a blank line, bad values.
    write(
        f"{scratch}/20180731", "user_20180731-0000.csv",
        "\ufeffname,id,n,since\r\n"
        '"Smith, ""Jo""",a,1,2011-01-01\r\n'
        "\r\n"
        "  padded,b,x,2011-01-01\r\n"
        "short,c\r\n"
        "d_name,d,4,2011-02-30\r\n"
        "e_name,e,5,\r\n",
    )
    # The next run date's file puts the columns in another order and adds one.
    write(f"{scratch}/20180831", "user_20180831-0000.csv", "id,extra,since,n,name\nf,z,2012-03-04,6,F\n")
    rows = csv_files.read_dated_snapshots(spark, f"{scratch}/{{run_date}}", ["20180731", "20180831"], TYPES, list(TYPES))
    got = sorted((r.snap_date, r.id, r.name, r.n, str(r.since), r.bad_value, r.malformed) for r in rows.collect())
    assert got == [
        ("20180731", "a", 'Smith, "Jo"', 1, "2011-01-01", False, False),
        ("20180731", "b", "padded", None, "2011-01-01", True, False),
        ("20180731", "c", "short", None, "None", False, True),
        ("20180731", "d", "d_name", 4, "None", True, False),
        ("20180731", "e", "e_name", 5, "None", False, False),
        ("20180831", "f", "F", 6, "2012-03-04", False, False),
    ]


def test_missing_required_column_is_refused(spark, scratch):
    write(f"{scratch}/x", "f.csv", "id,name\na,b\n")
    try:
        csv_files.conform_text(csv_files.read_csv_text(spark, f"{scratch}/x"), TYPES, list(TYPES))
    except ValueError as exc:
        assert "lack columns" in str(exc)
    else:
        raise AssertionError("a file without required columns was accepted")


def test_files_with_another_column_order_are_refused(spark, scratch):
    write(f"{scratch}/mixed", "a.csv", "id,name\n1,Ann\n")
    write(f"{scratch}/mixed", "b.csv", "name,id\nBob,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_files.read_csv_text(spark, f"{scratch}/mixed").collect()
