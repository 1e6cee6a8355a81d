"""Publishing histories: staged writes, atomic switch, reruns, failures, catch-up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimtrail import jobs
from dimtrail.operators import scd2
from dimtrail.sources.store import HistoryStore, PublishError
from dimtrail.spec import OPEN_END, DimensionSpec

SPEC = DimensionSpec(keys=("id",), tracked=("n",))
SNAP = "id string, n int"
LAYOUT = ["id", "n", "eff_dt", "exp_dt"]


def snap(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def store_in(spark, scratch, name="hist", inputs=()):
    return HistoryStore(spark, f"file://{scratch}/{name}", SPEC, inputs=inputs)


def as_rows(df):
    return sorted(tuple(r) for r in df.select(*LAYOUT).collect())


def test_first_run_then_monthly_runs(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1), ("b", 1)]), "20180731", columns=LAYOUT)
    r = jobs.monthly_run(store, snap(spark, [("a", 2), ("c", 1)]), "20180831")
    assert r.status == "published"
    assert r.counts["new"] == 1 and r.counts["changed"] == 1 and r.counts["deleted"] == 1
    assert as_rows(store.read()) == [
        ("a", 1, dt.date(2018, 7, 31), dt.date(2018, 8, 30)),
        ("a", 2, dt.date(2018, 8, 31), OPEN_END),
        ("b", 1, dt.date(2018, 7, 31), dt.date(2018, 8, 30)),
        ("c", 1, dt.date(2018, 8, 31), OPEN_END),
    ]
    assert store.row_counts() == (4, 2)
    # Readers can still see the version published by the first run.
    assert len(as_rows(store.read("20180731"))) == 2


def test_only_open_versions_are_rewritten(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1)]), "20180731", columns=LAYOUT)
    jobs.monthly_run(store, snap(spark, [("a", 2)]), "20180831")
    jobs.monthly_run(store, snap(spark, [("a", 3)]), "20180930")
    parts = store.manifest()
    assert parts[-1].endswith("state=current")
    assert sum(p.endswith("state=closed") for p in parts) == 2


def test_second_first_run_is_refused(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1)]), "20180731", columns=LAYOUT)
    with pytest.raises(scd2.RunRejected):
        jobs.first_run(store, snap(spark, [("a", 1)]), "20180831", columns=LAYOUT)


def test_first_run_rejects_bad_keys_and_publishes_nothing(spark, scratch):
    store = store_in(spark, scratch)
    with pytest.raises(scd2.RunRejected):
        jobs.first_run(store, snap(spark, [("a", 1), ("a", 2)]), "20180731", columns=LAYOUT)
    assert not store.exists()


def test_empty_snapshot_is_refused_unless_allowed(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1)]), "20180731", columns=LAYOUT)
    with pytest.raises(scd2.RunRejected):
        jobs.monthly_run(store, snap(spark, []), "20180831")
    jobs.monthly_run(store, snap(spark, []), "20180831", allow_empty=True)
    assert store.row_counts() == (1, 0)


def test_rerun_is_a_noop_and_stale_run_is_rejected(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1)]), "20180731", columns=LAYOUT)
    jobs.monthly_run(store, snap(spark, [("a", 2)]), "20180831")
    before = store.manifest()
    assert jobs.monthly_run(store, snap(spark, [("a", 2)]), "20180831").status == "noop"
    assert store.manifest() == before
    with pytest.raises(scd2.RunRejected):
        jobs.monthly_run(store, snap(spark, [("a", 3)]), "20180831")
    with pytest.raises(scd2.RunRejected):
        jobs.monthly_run(store, snap(spark, [("a", 3)]), "20180731")


def test_failed_run_leaves_previous_history_readable(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1)]), "20180731", columns=LAYOUT)
    before = as_rows(store.read())
    with pytest.raises(scd2.RunRejected):
        jobs.monthly_run(store, snap(spark, [("a", 1), ("a", 2)]), "20180831")
    assert store.latest() == dt.date(2018, 7, 31)
    assert as_rows(store.read()) == before


def test_target_that_is_an_input_is_refused(spark, scratch):
    with pytest.raises(PublishError):
        HistoryStore(spark, f"{scratch}/hist", SPEC, inputs=[f"{scratch}/hist/seg"])


def test_catch_up_stops_at_invalid_and_resumes(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1)]), "20180731", columns=LAYOUT)
    snaps = {
        "20180831": snap(spark, [("a", 2)]),
        "20180930": snap(spark, [("a", 3), ("a", 4)]),
        "20181031": snap(spark, [("a", 5)]),
    }
    valid = {"20180831": True, "20180930": False, "20181031": True}
    reports = jobs.catch_up(store, snaps.get, list(snaps), valid)
    assert [r.status for r in reports] == ["published", "rejected"]
    assert store.latest() == dt.date(2018, 8, 31)
    log = sorted((r.run_date, r.status) for r in store.run_log().collect())
    assert log == [("20180831", "published"), ("20180930", "rejected")]
    # After the snapshot is corrected the job resumes at the first unpublished date.
    snaps["20180930"] = snap(spark, [("a", 3)])
    reports = jobs.catch_up(store, snaps.get, list(snaps))
    assert [r.run_date for r in reports] == [dt.date(2018, 9, 30), dt.date(2018, 10, 31)]


def test_quarantine_run_writes_reasons(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1), ("b", 1)]), "20180731", columns=LAYOUT)
    qdir = f"file://{scratch}/quarantine"
    s = snap(spark, [("a", 1), ("a", 2), (None, 9), ("b", 2)])
    report = jobs.monthly_run(store, s, "20180831", quarantine=True, quarantine_dir=qdir)
    assert report.counts["quarantined"] == 1 and report.counts["changed"] == 1
    reasons = sorted((r.id or "", r.reason) for r in spark.read.orc(f"{qdir}/20180831-*").collect())
    assert reasons == [("", "null_key"), ("a", "conflicting_key"), ("a", "conflicting_key")]
    current = sorted((r.id, r.n) for r in store.read_current().collect())
    assert current == [("a", 1), ("b", 2)]


def test_orc_files_are_snappy(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1)]), "20180731", columns=LAYOUT)
    files = [f for _, _, fs in os.walk(f"{scratch}/hist") for f in fs if f.endswith(".orc")]
    assert files and all(".snappy." in f for f in files)


def test_file_size_is_bounded_on_request(spark, scratch):
    store = HistoryStore(spark, f"file://{scratch}/small_files", SPEC, max_records_per_file=2)
    jobs.first_run(store, snap(spark, [(f"k{i}", i) for i in range(7)]), "20180731", columns=LAYOUT)
    files = [f for _, _, fs in os.walk(f"{scratch}/small_files") for f in fs if f.endswith(".orc")]
    assert len(files) >= 4
    assert len(as_rows(store.read())) == 7


def test_time_travel_reads_only_segments_that_can_match(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1), ("b", 1)]), "20180731", columns=LAYOUT)
    for day, n in (("20180831", 2), ("20180930", 3), ("20181031", 4)):
        jobs.monthly_run(store, snap(spark, [("a", n), ("b", 1)]), day)
    whole = store.read()
    for day in (dt.date(2018, 8, 15), dt.date(2018, 9, 29), dt.date(2018, 10, 31), dt.date(2018, 7, 1)):
        lit = F.lit(day).cast("date")
        want = as_rows(whole.where((F.col("eff_dt") <= lit) & (F.col("exp_dt") >= lit)))
        assert as_rows(store.read_valid_on(day)) == want
    # A day after every closed version needs the open versions only.
    entries = store._entries()
    assert all(until is not None and until < dt.date(2018, 10, 31) for _, _, until in entries[:-1])


def test_time_travel_over_an_imported_history(spark, scratch, small_dir):
    from dimtrail import users
    from dimtrail.sources.tables import read_table

    legacy = read_table(spark, small_dir, "user_history")
    store = HistoryStore(spark, f"file://{scratch}/imported", users.SPEC)
    jobs.import_history(store, legacy)
    for day in (dt.date(2018, 2, 15), dt.date(2018, 5, 30), dt.date(2018, 6, 30)):
        lit = F.lit(day).cast("date")
        want = legacy.where((F.col("eff_dt") <= lit) & (F.col("exp_dt") >= lit))
        got = store.read_valid_on(day)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
