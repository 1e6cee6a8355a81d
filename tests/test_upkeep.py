"""What surrounds a history, on small rows: knowledge over time, placeholders, erasure, export."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from dimtrail.operators import facts, history, snapshots
from dimtrail.plans import upkeep
from dimtrail.sources.csv_files import export_csv, read_export
from dimtrail.spec import OPEN_END, DimensionSpec
from support import data_root

SPEC = DimensionSpec(keys=("id",), tracked=("n",))
DAY = dt.date


def versions(spark, *rows):
    return spark.createDataFrame(list(rows), "id string, n int, eff_dt date, exp_dt date")


def test_versions_are_known_in_spells(spark):
    """The correction of 1 March takes back that `a` was closed on 1 February."""
    closed = ("a", 1, DAY(2020, 1, 1), DAY(2020, 1, 31))
    open_a, open_b = ("a", 1, DAY(2020, 1, 1), OPEN_END), ("b", None, DAY(2020, 1, 1), OPEN_END)
    before = history.recorded(versions(spark, closed, open_b), SPEC, until=DAY(2020, 2, 29))
    after = history.recorded(versions(spark, open_a, open_b), SPEC, since=DAY(2020, 3, 1))
    found = sorted((r.id, r.exp_dt, r.known_from, r.known_to) for r in history.known_versions([before, after]).collect())
    assert found == [
        ("a", DAY(2020, 1, 31), DAY(2020, 2, 1), DAY(2020, 2, 29)),
        ("a", OPEN_END, DAY(2020, 1, 1), DAY(2020, 1, 31)),
        ("a", OPEN_END, DAY(2020, 3, 1), OPEN_END),
        ("b", OPEN_END, DAY(2020, 1, 1), OPEN_END),
    ]


def test_placeholders(spark):
    runs = [DAY(2020, 1, 1), DAY(2020, 2, 1), DAY(2020, 3, 1)]
    known = versions(
        spark,
        ("first", 1, runs[0], OPEN_END),
        ("filled", 1, runs[2], DAY(2020, 3, 9)), ("filled", 2, DAY(2020, 3, 10), OPEN_END),
        ("too late", 1, runs[1], OPEN_END),
    )
    at = lambda month, day: dt.datetime(2020, month, day, 12)
    written = spark.createDataFrame(
        [
            ("first", at(1, 1), at(1, 1)),
            ("filled", at(1, 20), at(1, 20)), ("filled", at(1, 10), at(2, 20)),  # the older one arrives after the run
            ("too late", at(1, 15), at(2, 1)),
            ("never", at(2, 5), at(2, 5)), ("never", at(2, 5), at(2, 5)),
            ("after all runs", at(3, 1), at(3, 1)),
            (None, at(1, 5), at(1, 5)),
        ],
        "id string, happened timestamp, arrived timestamp",
    )
    found = facts.with_placeholders(known, written, runs, SPEC, "happened", "arrived")
    assert sorted(tuple(r) for r in found.where("id != 'never'").collect()) == [
        ("filled", 1, DAY(2020, 1, 20), DAY(2020, 3, 9), False),
        ("filled", 2, DAY(2020, 3, 10), OPEN_END, False),
        ("first", 1, runs[0], OPEN_END, False),
        ("too late", 1, runs[1], OPEN_END, False),
    ]
    assert [tuple(r) for r in found.where("id = 'never'").collect()] == [("never", None, DAY(2020, 2, 5), OPEN_END, True)]


def test_erased_users_leave_the_published_tables(spark, scratch):
    odd = os.path.join(data_root(), "odd")
    reviews = upkeep.publish_erasure(spark, odd, f"{scratch}/erased")
    erased = {r.user_id for r in spark.read.orc(f"{scratch}/erased/erased").collect()}
    assert erased
    for name in ("user_history", "user_snapshots"):
        kept = spark.read.orc(f"{scratch}/erased/{name}")
        given = spark.read.parquet(f"{odd}/{name}.parquet")
        assert kept.columns == given.columns
        assert kept.count() == given.where(F.col("user_id").isNull() | ~F.col("user_id").isin(list(erased))).count()
    assert not erased & {r.user_id for r in reviews.select("user_id").distinct().collect()}
    stored = spark.read.parquet(f"{odd}/user_reviews.parquet")
    stars = lambda rows: sorted(map(tuple, rows.groupBy("business_id").agg(F.count("*"), F.sum("stars")).collect()))
    assert stars(reviews) == stars(stored)


def test_exported_text_comes_back(spark, scratch):
    texts = [None, "", "None", " a ", "  ", "a\rb", "a\r\nb", "\n", '"', 'a"b', '""', "a,b", "\\", '\\"', "#x", "\t", "é漢😀", "﻿x"]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(texts, texts[1:] + texts[:1]))], "i int, a string, b string")
    export_csv(rows, f"{scratch}/out", ["a", "b", "i"], max_records_per_file=5)
    back = read_export(spark, f"{scratch}/out", ["a", "b", "i"]).collect()
    assert sorted((int(r.i), r.a, r.b) for r in back) == sorted(map(tuple, rows.collect()))
    export_csv(rows.limit(0), f"{scratch}/none", ["a", "b"])
    assert read_export(spark, f"{scratch}/none", ["a", "b"]).count() == 0


def test_column_profile(spark):
    rows = spark.createDataFrame([("d", "x", 1.5), ("d", " ", None), ("d", "x ", 1.5), ("d", None, 3.0), ("e", None, None)], "day string, t string, v double")
    found = {(r.day, r.column_name): tuple(r)[2:] for r in snapshots.column_profile(rows, "day", ["t", "v"]).collect()}
    assert found == {
        ("d", "t"): (4, 1, 1, 3, None, None, None),
        ("d", "v"): (4, 1, 0, 2, 1.5, 3.0, 2.0),
        ("e", "t"): (1, 1, 0, 0, None, None, None),
        ("e", "v"): (1, 1, 0, 0, None, None, None),
    }
