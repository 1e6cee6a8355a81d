"""Streaming jobs: equal to their batch counterparts, and safe to restart."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from support import rows_of_spark
from dimtrail import users
from dimtrail.plans import replay, streams
from dimtrail.plans import reviews as batch_reviews
from dimtrail.sources.tables import read_table
from dimtrail.streaming import reviews as rs

# The first snapshot applied by the stream; earlier versions come from the legacy history.
FIRST_STREAMED_RUN = dt.date(2018, 7, 31)


def test_snapshot_stream_equals_batch_runs(spark, small_dir):
    streamed = rows_of_spark(streams.stream_snapshot_merge(spark, small_dir))
    store, _, _ = replay._from_published(spark, small_dir, "batch_equivalent", quarantine=True)
    assert streamed == rows_of_spark(store.read())


def test_review_dedup_survives_a_restart(spark, small_dir, scratch):
    reviews = read_table(spark, small_dir, "user_reviews")
    landing = f"{scratch}/landing"
    # The feed arrives in two deliveries; the second repeats part of the first.
    first = reviews.where("review_id % 2 = 0")
    first.write.parquet(f"{landing}/part1")
    sink, ckpt = f"file://{scratch}/table", f"file://{scratch}/ckpt"

    def run():
        stream = spark.readStream.schema(reviews.schema).option("recursiveFileLookup", "true").parquet(landing)
        q = rs.dedup_to_table(stream, sink, ckpt)
        q.awaitTermination()
        assert q.exception() is None

    run()
    reviews.write.parquet(f"{landing}/part2")
    run()
    # Running again with nothing new, as after a restart, changes nothing.
    run()
    got = spark.read.orc(sink).select(*reviews.columns)
    # The first delivery holds every copy of its reviews, so each is there at its first arrival.
    assert rows_of_spark(got) == rows_of_spark(batch_reviews.reviews_dedup(spark, small_dir))


def test_review_dedup_reads_only_the_months_of_a_batch(spark, scratch):
    schema = "review_id long, review_ts timestamp, ingested_at timestamp"
    days = [("2019-01-05", "2019-01-06"), ("2019-02-01", "2019-02-02"), ("2019-02-01", "2019-06-30")]
    sink, landing = f"file://{scratch}/table", f"{scratch}/landing"

    def deliver(name, rows):
        instants = [(i, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for i, a, b in rows]
        spark.createDataFrame(instants, schema).coalesce(1).write.parquet(f"{landing}/{name}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        rs.dedup_to_table(stream, sink, f"{scratch}/ckpt").awaitTermination()

    deliver("a", [(1, *days[0]), (2, *days[1])])
    # A month that the next batch doesn't touch may even be unreadable.
    (january,) = glob.glob(f"{scratch}/table/written_month=2019-01-01/*.orc")
    with open(january, "wb") as file:
        file.write(b"made unreadable for this test")
    deliver("b", [(2, *days[2]), (3, *days[2])])
    february = spark.read.orc(f"{sink}/written_month=2019-02-01")
    assert sorted((r.review_id, r.ingested_at.month) for r in february.collect()) == [(2, 2), (3, 6)]


def test_enriched_stream_keeps_every_arriving_row(spark, small_dir):
    out = streams.stream_reviews_enrich_current(spark, small_dir)
    assert out.count() == read_table(spark, small_dir, "user_reviews").count()


def test_daily_counts_are_exact_for_closed_days(spark, small_dir):
    out = {(r.day, r.business_id): r.reviews for r in streams.stream_review_counts_watermark(spark, small_dir).collect()}
    reviews = read_table(spark, small_dir, "user_reviews").select(F.to_date("review_ts").alias("day"), "business_id", "review_ts")
    # The feed is one batch, so no review is late; days that end after the watermark stay open.
    watermark = reviews.agg(F.max("review_ts")).first()[0] - dt.timedelta(days=7)
    closed = reviews.where(F.col("day") < F.lit(watermark.date()))
    assert out == {(r.day, r.business_id): r["count"] for r in closed.groupBy("day", "business_id").count().collect()}


def test_streamed_history_keeps_the_laws(spark, small_dir):
    rows = streams.stream_snapshot_merge(spark, small_dir).collect()
    current = [r.user_id for r in rows if r.exp_dt == users.SPEC.open_end]
    assert len(current) == len(set(current))
    assert all(r.eff_dt <= r.exp_dt for r in rows)
    by_key = {}
    for r in rows:
        by_key.setdefault(r.user_id, []).append((r.eff_dt, r.exp_dt))
    # Versions of a key written by the stream never overlap (the imported legacy
    # history may hold overlapping copies, which are passed on untouched).
    for spans in by_key.values():
        spans.sort()
        for (a0, a1), (b0, b1) in zip(spans, spans[1:]):
            assert a1 < b0 or b0 < FIRST_STREAMED_RUN


def test_daily_counts_do_not_depend_on_the_session_time_zone(spark, small_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(rows_of_spark(streams.stream_review_counts_watermark(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
