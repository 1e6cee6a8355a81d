"""Histories in catalog tables: formats, safe switching, corrections, jobs that run at once."""

from __future__ import annotations

import datetime as dt

import pytest

from dimtrail import jobs
from dimtrail.operators import scd2
from dimtrail.sources import catalog
from dimtrail.spec import OPEN_END
from test_store_and_jobs import LAYOUT, SPEC, as_rows, snap


class Table:
    """A history in a table of its own."""

    def __init__(self, spark, scratch):
        self.spark, self.name, self.root = spark, catalog.table_name("hist"), f"file://{scratch}/tables"

    def first(self, rows, day="20180731", **options):
        jobs.first_run_on_table(self.spark, self.name, snap(self.spark, rows), day, SPEC, self.root, columns=LAYOUT, **options)

    def monthly(self, rows, day, **options):
        snapshot = rows if hasattr(rows, "columns") else snap(self.spark, rows)
        jobs.monthly_run_on_table(self.spark, self.name, snapshot, day, SPEC, self.root, **options)

    def rows(self):
        return as_rows(self.spark.table(self.name))

    def short(self):
        return [(key, n, str(eff)[5:7], str(exp)[:7]) for key, n, eff, exp in self.rows()]


@pytest.fixture()
def table(spark, scratch):
    made = Table(spark, scratch)
    yield made
    spark.sql(f"DROP TABLE IF EXISTS {made.name}")


@pytest.mark.parametrize("stored_as", ["orc", "parquet", "json", "csv OPTIONS (header 'true', sep ';')"])
def test_table_keeps_its_format_and_column_order(spark, table, stored_as):
    spark.sql(f"CREATE TABLE {table.name} (exp_dt date, n int, eff_dt date, id string) USING {stored_as} LOCATION '{table.root}/t0'")
    table.first([("a", 1), ("b;", 1)])
    table.monthly([("a", 2), ("b;", 1)], "20180831")
    assert table.rows() == [
        ("a", 1, dt.date(2018, 7, 31), dt.date(2018, 8, 30)),
        ("a", 2, dt.date(2018, 8, 31), OPEN_END),
        ("b;", 1, dt.date(2018, 7, 31), OPEN_END),
    ]
    assert spark.table(table.name).columns == ["exp_dt", "n", "eff_dt", "id"]
    folder = catalog.current_folder(spark, table.name)
    if stored_as == "orc":
        assert all(".snappy." in name for name in spark.read.orc(folder).inputFiles())


def test_partitioned_table_is_refused_and_stays(spark, table):
    spark.sql(f"CREATE TABLE {table.name} (id string, n int) USING orc PARTITIONED BY (n) LOCATION '{table.root}/t0'")
    spark.sql(f"INSERT INTO {table.name} VALUES ('a', 1)")
    with pytest.raises(catalog.PublishError):
        catalog.publish_table(spark, table.name, snap(spark, [("b", 2)]), table.root)
    assert [tuple(r) for r in spark.table(table.name).collect()] == [("a", 1)]


def test_first_run_replaces_a_history_only_on_request(table):
    table.first([("a", 1)])
    table.monthly([("a", 2)], "20180831")
    with pytest.raises(jobs.RunRejected):
        table.first([("b", 1)])
    table.first([("b", 1)], overwrite=True)
    assert table.rows() == [("b", 1, dt.date(2018, 7, 31), OPEN_END)]
    table.monthly([("b", 2)], "20180831")
    assert table.short() == [("b", 1, "07", "2018-08"), ("b", 2, "08", "2099-12")]


def test_empty_snapshot_is_refused_unless_allowed(table):
    table.first([("a", 1)])
    with pytest.raises(jobs.RunRejected):
        table.monthly([], "20180831")
    with pytest.raises(jobs.RunRejected):
        table.first([], overwrite=True)
    assert table.short() == [("a", 1, "07", "2099-12")]
    table.monthly([], "20180831", allow_empty=True)
    assert table.short() == [("a", 1, "07", "2018-08")]


def test_failed_run_leaves_the_table(table):
    table.first([("a", 1)])
    with pytest.raises(Exception, match="NULL"):
        table.monthly([(None, 1)], "20180831")
    assert table.short() == [("a", 1, "07", "2099-12")]
    for _ in range(2):  # a repeated run changes nothing
        table.monthly([("a", 2)], "20180831")
        assert table.short() == [("a", 1, "07", "2018-08"), ("a", 2, "08", "2099-12")]


# Made up for these tests.
SNAPSHOTS = {"20180731": [("a", 1)], "20180831": [("a", 2)], "20180930": [("a", 2), ("b", 1)], "20181031": [("a", 3)]}


def test_corrections_repeat_later_runs_only(spark, table):
    snapshots = dict(SNAPSHOTS)
    table.first(snapshots["20180731"])
    for day in ("20180831", "20180930", "20181031"):
        table.monthly(snapshots[day], day)
    everything = table.rows()

    def correct(dates, since):
        return jobs.correct_on_table(spark, table.name, lambda d: snap(spark, snapshots[d]), lambda: dates, since, SPEC, table.root)

    remaining = [d for d in snapshots if d != "20180831"]
    for _ in range(2):  # a second correction changes nothing
        assert [r.run_date.month for r in correct(remaining, "20180831")] == [9, 10]
        assert table.short() == [("a", 1, "07", "2018-09"), ("a", 2, "09", "2018-10"), ("a", 3, "10", "2099-12"), ("b", 1, "09", "2018-10")]
    correct(list(snapshots), "20180831")
    assert table.rows() == everything
    snapshots["20180930"] = [(None, 1)]
    with pytest.raises(jobs.RunRejected):
        correct(list(snapshots), "20180930")
    assert table.rows() == everything
    # The first snapshot can be corrected too, and the last one withdrawn.
    correct(["20180831", "20181031"], "20180731")
    assert table.short() == [("a", 2, "08", "2018-10"), ("a", 3, "10", "2099-12")]
    correct(["20180831"], "20181031")
    assert table.short() == [("a", 2, "08", "2099-12")]


def test_run_published_during_a_correction_survives(spark, table):
    table.first(SNAPSHOTS["20180731"])
    table.monthly([("a", 9)], "20180831")
    applied = ["20180731", "20180831"]
    correction = (spark, table.name, lambda d: snap(spark, SNAPSHOTS[d]), lambda: applied, "20180831", SPEC, table.root)
    prepared = jobs.prepare_correction(*correction)
    table.monthly(SNAPSHOTS["20180930"], "20180930")
    applied.append("20180930")
    with pytest.raises(catalog.Superseded):
        catalog.publish_table(spark, table.name, prepared.rows, table.root, replaces=prepared.replaces)
    assert ("b", 1, "09", "2099-12") in table.short()
    jobs.correct_on_table(*correction, prepared=prepared)
    assert table.short() == [("a", 1, "07", "2018-08"), ("a", 2, "08", "2099-12"), ("b", 1, "09", "2099-12")]


@pytest.mark.parametrize("restated", [False, True])
def test_correction_repeats_its_runs_only_if_earlier_versions_changed(spark, table, restated):
    table.first(SNAPSHOTS["20180731"])
    table.monthly([("a", 9)], "20180831")
    applied, read = ["20180731", "20180831"], []

    def snapshot_of(day):
        read.append(day)
        return snap(spark, SNAPSHOTS[day])

    correction = (spark, table.name, snapshot_of, lambda: applied, "20180831", SPEC, table.root)
    prepared = jobs.prepare_correction(*correction)
    if restated:  # the first snapshot is delivered again, with another value
        first = {**SNAPSHOTS, "20180731": [("a", 7)]}
        jobs.correct_on_table(spark, table.name, lambda d: snap(spark, first[d]), lambda: applied, "20180731", SPEC, table.root)
    for day in ("20180930", "20181031"):
        table.monthly(SNAPSHOTS[day], day)
        applied.append(day)
    read.clear()
    reports = jobs.correct_on_table(*correction, prepared=prepared)
    assert read == (["20180831"] if restated else []) + ["20180930", "20181031"]
    assert [r.run_date.month for r in reports] == [8, 9, 10]
    assert table.short() == sorted([
        ("a", 7 if restated else 1, "07", "2018-08"), ("a", 2, "08", "2018-10"), ("a", 3, "10", "2099-12"), ("b", 1, "09", "2018-10"),
    ])


def test_correction_published_during_a_run_survives(spark, table, monkeypatch):
    table.first(SNAPSHOTS["20180731"])
    table.monthly([("a", 9)], "20180831")
    merge, corrected = jobs.merge, []

    def slow_merge(*args, **kwargs):
        rows = merge(*args, **kwargs)
        if not corrected:
            corrected.append(True)
            jobs.correct_on_table(spark, table.name, lambda d: snap(spark, SNAPSHOTS[d]), lambda: ["20180731", "20180831"], "20180831", SPEC, table.root)
        return rows

    monkeypatch.setattr(jobs, "merge", slow_merge)
    table.monthly(SNAPSHOTS["20180930"], "20180930")
    assert table.short() == [("a", 1, "07", "2018-08"), ("a", 2, "08", "2099-12"), ("b", 1, "09", "2099-12")]


def test_switch_stopped_halfway_is_completed(spark, table, monkeypatch):
    table.first([("a", 1)])
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "_switch", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.monthly([("a", 2)], "20180831")
    assert table.short() == [("a", 1, "07", "2099-12")]
    table.monthly([("a", 3)], "20180930")
    assert table.short() == [("a", 1, "07", "2018-08"), ("a", 2, "08", "2018-09"), ("a", 3, "09", "2099-12")]


def test_untracked_values_are_refreshed_in_open_versions(spark, table):
    schema = "id string, n int, name string"
    spark.sql(f"CREATE TABLE {table.name} (id string, n int, name string, eff_dt date, exp_dt date) USING orc LOCATION '{table.root}/t0'")
    table.monthly(spark.createDataFrame([("a", 1, "old"), ("b", 1, "kept")], schema), "20180731")
    table.monthly(spark.createDataFrame([("a", 2, "old"), ("b", 1, "kept")], schema), "20180831")
    fresh = spark.createDataFrame([("a", 5, None)], schema)
    jobs.refresh_untracked_on_table(spark, table.name, fresh, ["name"], SPEC, table.root)
    assert {(r.id, r.n, r.name) for r in spark.table(table.name).collect()} == {("a", 1, "old"), ("a", 2, None), ("b", 1, "kept")}


def test_new_columns_join_a_table_on_request(spark, table):
    table.first([("a", 1), ("b", 1)])
    wide = spark.createDataFrame([("a", "north", 2), ("b", "south", 1)], "id string, region string, n int")
    table.monthly(wide, "20180831", widen=True)
    rows = spark.table(table.name).select("id", "n", "region").collect()
    assert {tuple(r) for r in rows} == {("a", 1, None), ("a", 2, "north"), ("b", 1, None)}


def test_table_that_is_also_the_input_is_replaced_through_staging(spark, table):
    history = spark.createDataFrame([("a", 1, dt.date(2018, 7, 31), OPEN_END)], "id string, n int, eff_dt date, exp_dt date")
    catalog.publish_table(spark, table.name, history, table.root)
    catalog.publish_table(spark, table.name, scd2.merge(spark.table(table.name), snap(spark, [("a", 2)]), "20180831", SPEC), table.root)
    assert table.short() == [("a", 1, "07", "2018-08"), ("a", 2, "08", "2099-12")]
