"""Named streaming queries: the tables are read as file streams and every query
runs until the available input is processed, then its committed output is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail import jobs, users
from dimtrail.plans import replay
from dimtrail.sources.store import HistoryStore, scratch_root
from dimtrail.sources.tables import Tables, stream_table, table_path
from dimtrail.streaming import reviews as rs
from dimtrail.streaming import snapshots as ss


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return stream_table(spark, tables_dir, name)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_reviews_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingestion that appends each review to a review table once, at its
    first arrival; re-deliveries and double writes are dropped."""
    root = scratch_root(spark, "reviews_stream_dedup")
    _run(rs.dedup_to_table(_stream_of(spark, tables_dir, "user_reviews"), f"{root}/table", f"{root}/checkpoint"))
    out = spark.read.orc(f"{root}/table")
    return out.select(*Tables(spark, tables_dir).user_reviews.columns)


def stream_reviews_enrich_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arriving review row, copies included, with its writer's current name,
    elite status and review count."""
    t = Tables(spark, tables_dir)
    root = scratch_root(spark, "reviews_stream_enrich")
    hot = rs.busiest_keys(t.user_reviews, "user_id")
    stream = _stream_of(spark, tables_dir, "user_reviews").select("review_id", "user_id", "ingested_at")
    _run(
        rs.enrich_current_to_files(
            stream, t.user_history, users.SPEC, ("name", "elite", "review_count"),
            f"{root}/out", f"{root}/checkpoint", hot=hot,
        )
    )
    v = F.col("__v")
    return spark.read.orc(f"{root}/out").select(
        "review_id", "user_id", "ingested_at", v["name"].alias("name"), v["elite"].alias("elite"),
        v["review_count"].alias("current_review_count"),
    )


def stream_review_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily review counts per business with a seven-day lateness watermark on the
    time of writing; a day is emitted once final, and later reviews of it are dropped."""
    root = scratch_root(spark, "reviews_stream_daily")
    stream = _stream_of(spark, tables_dir, "user_reviews").select(
        rs.utc_instant("review_ts").alias("review_ts"), "business_id"
    )
    _run(rs.daily_counts_to_files(stream, "review_ts", "business_id", "7 days", f"{root}/out", f"{root}/checkpoint"))
    return spark.read.orc(f"{root}/out")


def stream_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots read as a stream and applied, whole and in date order, to the
    published history with quarantine of bad keys; returns the final history."""
    t = Tables(spark, tables_dir)
    inputs = [table_path(tables_dir, "user_history"), table_path(tables_dir, "user_snapshots")]
    store = HistoryStore(spark, scratch_root(spark, "user_hist_stream"), users.SPEC, inputs=inputs)
    jobs.import_history(store, t.user_history)
    stream = _stream_of(spark, tables_dir, "user_snapshots")
    _run(
        ss.merge_stream(
            stream, store, lambda rows, d: users.snapshot_for_run(rows, d),
            f"{store.root}/_stream_checkpoint", f"{store.root}/_quarantine",
        )
    )
    return store.read()


# The streamed de-duplication must equal the batch one: first arrival per review.
STREAM_REVIEWS_DEDUP_SQL = """
SELECT * FROM user_reviews QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1
"""

# Every review row, copies included, with the current row of its writer.
STREAM_REVIEWS_ENRICH_CURRENT_SQL = """
WITH c0 AS (SELECT DISTINCT * FROM user_history WHERE exp_dt = DATE '2099-12-31' AND user_id IS NOT NULL),
c1 AS (SELECT *, RANK() OVER (PARTITION BY user_id ORDER BY eff_dt DESC) AS rk FROM c0),
cur AS (SELECT user_id, ANY_VALUE(c1) AS v, COUNT(*) AS n FROM c1 WHERE rk = 1 GROUP BY user_id)
SELECT r.review_id, r.user_id, r.ingested_at,
       CASE WHEN n = 1 THEN v.name END AS name, CASE WHEN n = 1 THEN v.elite END AS elite,
       CASE WHEN n = 1 THEN v.review_count END AS current_review_count
FROM user_reviews r LEFT JOIN cur USING (user_id)
"""

# The streamed merge equals the batch runs: the published history continued
# through every snapshot with quarantine of bad keys.
STREAM_SNAPSHOT_MERGE_SQL = replay.FROM_PUBLISHED_WITH_QUARANTINE_SQL
