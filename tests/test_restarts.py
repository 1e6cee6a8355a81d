"""Stopped and repeated runs, and rows that special cases could lose."""

from __future__ import annotations

import pytest
from dimtrail import jobs
from dimtrail.operators import history as hist
from dimtrail.streaming import reviews
from pyspark.sql import functions as F

from test_store_and_jobs import LAYOUT, snap, store_in


def test_run_stopped_before_the_switch_can_be_repeated(spark, scratch, monkeypatch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1)]), "20180731", columns=LAYOUT)
    bad = snap(spark, [("a", 2), (None, 9)])
    run = lambda: jobs.monthly_run(store, bad, "20180831", quarantine=True, quarantine_dir=f"file://{scratch}/q")
    with monkeypatch.context() as patch:
        patch.setattr(store, "_commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            run()
    assert run().status == "published"
    assert run().status == "noop"
    assert [(r.id, r.n) for r in store.read_current().collect()] == [("a", 2)]


def test_catch_up_restarts_on_a_snapshot_that_stays_bad(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1)]), "20180731", columns=LAYOUT)
    for _ in range(2):
        reports = jobs.catch_up(store, lambda _: snap(spark, [(None, 1)]), ["20180831"], rejected_dir=f"file://{scratch}/r")
        assert [r.status for r in reports] == ["rejected"]
        with pytest.raises(jobs.RunRejected):
            jobs.all_published(reports)


def test_enrichment_keeps_rows_without_a_key(spark, scratch):
    store = store_in(spark, scratch)
    jobs.first_run(store, snap(spark, [("a", 1), ("b", 2)]), "20180731", columns=LAYOUT)
    spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, review int").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id string, review int").parquet(f"{scratch}/in")
    reviews.enrich_current_to_files(stream, store.read(), store.spec, ["n"], f"{scratch}/out", f"{scratch}/c", hot=["a"]).awaitTermination()
    assert spark.read.orc(f"{scratch}/out").count() == 3


def test_inverted_version_leaves_a_gap_whole(spark, scratch):
    store = store_in(spark, scratch)
    rows = [("a", "2018-01-01", "2018-01-31"), ("a", "2018-03-01", "2018-02-10"), ("a", "2018-05-01", "2018-05-31")]
    history = spark.createDataFrame(rows, "id string, eff string, exp string")
    history = history.select("id", F.to_date("eff").alias(store.spec.eff_col), F.to_date("exp").alias(store.spec.exp_col))
    assert [(str(r.gap_start), str(r.gap_end)) for r in hist.gaps(history, store.spec).collect()] == [("2018-02-01", "2018-04-30")]


def test_repair_keeps_rows_without_a_key(spark, scratch):
    store = store_in(spark, scratch)
    row = "CAST(null AS STRING) AS id, 1 AS n, DATE'2018-01-31' AS eff_dt"
    rows = spark.sql(f"SELECT {row}, DATE'2018-02-27' AS exp_dt UNION ALL SELECT {row}, DATE'2018-03-30'")
    assert hist.repair(rows, store.spec).count() == 2
