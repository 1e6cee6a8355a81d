"""Named queries for what surrounds a published history: what it said when, which facts a
correction touches, users known from reviews only, erasure, and export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail import jobs, users
from dimtrail.functions.dates import parse_run_date, previous_day
from dimtrail.operators import erasure
from dimtrail.operators import facts as fx
from dimtrail.operators import history as hist
from dimtrail.operators.skew import hot_keys
from dimtrail.plans import replay
from dimtrail.sources.csv_files import export_csv, read_export
from dimtrail.sources.store import scratch_root, write_orc
from dimtrail.sources.tables import Tables

# The day on which the snapshot of 2018-12-31 arrived.
LATE_ARRIVAL = dt.date(2019, 4, 10)


def history_bitemporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version with the time in which the history held it, so that a report can be
    repeated as of any past day, also from before the late snapshot was fitted in."""
    before, after = replay.around_late_snapshot(spark, tables_dir)
    return hist.known_versions([
        hist.recorded(before, users.SPEC, until=previous_day(LATE_ARRIVAL)),
        hist.recorded(after, users.SPEC, since=LATE_ARRIVAL),
    ])


def _bitemporal_sql() -> str:
    months = ["20180731", "20180831", "20180930", "20181031", "20181130", "20190131", "20190228", "20190331"]
    later = ["20190430", "20190531", "20190630"]
    late = replay.LATE_SNAPSHOT
    states = [(d, replay.quarantine_runs_sql(d, without=late)) for d in months]
    states += [(f"{LATE_ARRIVAL:%Y%m%d}", replay.quarantine_runs_sql(months[-1]))]
    states += [(d, replay.quarantine_runs_sql(d)) for d in later]
    columns = ", ".join(users.HISTORY_COLUMNS)
    copies = "\nUNION ALL\n".join(f"SELECT {k} AS k, c.* FROM ({sql}) c" for k, (_, sql) in enumerate(states))
    days = ", ".join(f"({k}, DATE '{parse_run_date(d)}')" for k, (d, _) in enumerate(states))
    return f"""
WITH copies AS ({copies}),
days AS (SELECT * FROM (VALUES {days}) d(k, day)),
spells AS (SELECT *, k - ROW_NUMBER() OVER (PARTITION BY {columns} ORDER BY k) AS spell FROM copies),
known AS (SELECT {columns}, MIN(k) AS k0, MAX(k) AS k1 FROM spells GROUP BY {columns}, spell)
SELECT {columns}, a.day AS known_from, COALESCE(b.day - 1, DATE '2099-12-31') AS known_to
FROM known JOIN days a ON a.k = k0 LEFT JOIN days b ON b.k = k1 + 1
"""


# A full copy of the history after each delivery, compared row by row.
HISTORY_BITEMPORAL_SQL = _bitemporal_sql()

RESTATED_VALUES = ("name", "elite", "review_count", "average_stars")


def reviews_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose writer's version changed when the partial extract of 2019-02-28 was
    withdrawn, with old and new values, to correct tables that were built from them."""
    old, new = replay.around_withdrawal(spark, tables_dir)
    # Versions valid before the withdrawn run are the same in both histories.
    since = F.lit(parse_run_date(replay.FAULTY_SNAPSHOT)).cast("timestamp")
    written = Tables(spark, tables_dir).user_reviews.where(F.col("review_ts") >= since)
    reviews = fx.first_arrival(written, "review_id", "ingested_at", ["review_id", "user_id", "review_ts"])
    by_day = reviews.select("review_id", "user_id", F.to_date("review_ts").alias("__day"))
    return fx.restated(by_day, "__day", old, new, users.SPEC, RESTATED_VALUES)


def _restated_sql() -> str:
    names = ("eff_dt", *RESTATED_VALUES)
    picked = ", ".join(f"{side}.{c} AS {side}_{c}" for side in ("old", "new") for c in names)
    differs = " OR ".join(f"old.{c} IS DISTINCT FROM new.{c}" for c in names)
    valid = "{0}.user_id = r.user_id AND r.day BETWEEN {0}.eff_dt AND {0}.exp_dt"
    return f"""
WITH old AS ({replay.SCD2_REPLAY_QUARANTINE_SQL}), new AS ({replay.WITHDRAW_SNAPSHOT_SQL}),
r AS (SELECT DISTINCT review_id, user_id, review_ts::DATE AS day FROM user_reviews)
SELECT r.review_id, r.user_id, {picked}
FROM r LEFT JOIN old ON {valid.format("old")} LEFT JOIN new ON {valid.format("new")}
WHERE {differs}
"""


REVIEWS_RESTATED_SQL = _restated_sql()


def late_arriving_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of all snapshots, completed by users who wrote reviews before any snapshot
    had them, so that every review finds its writer."""
    store, reports = replay.rebuild(spark, tables_dir, quarantine=True, name="user_hist_placeholders")
    jobs.all_published(reports)
    reviews = Tables(spark, tables_dir).user_reviews
    return fx.with_placeholders(store.read(), reviews, store.published_runs(), users.SPEC, "review_ts", "ingested_at")


LATE_ARRIVING_USERS_SQL = f"""
WITH h AS ({replay.SCD2_REPLAY_QUARANTINE_SQL}),
runs AS (
  SELECT STRPTIME(snap_date, '%Y%m%d')::DATE AS run FROM (SELECT DISTINCT snap_date FROM user_snapshots)
  WHERE snap_date > (SELECT MIN(snap_date) FROM user_snapshots)
),
firsts AS (SELECT user_id, MIN(eff_dt) AS first_dt FROM h GROUP BY user_id),
made AS (
  SELECT r.user_id, runs.run, MIN(r.review_ts)::DATE AS since
  FROM user_reviews r JOIN runs ON r.review_ts < runs.run AND r.ingested_at < runs.run
  LEFT JOIN firsts USING (user_id) WHERE first_dt IS NULL OR first_dt >= runs.run
  GROUP BY r.user_id, runs.run QUALIFY ROW_NUMBER() OVER (PARTITION BY r.user_id ORDER BY runs.run) = 1
)
SELECT h.* REPLACE (COALESCE(made.since, h.eff_dt) AS eff_dt), FALSE AS placeholder
FROM h LEFT JOIN firsts ON firsts.user_id = h.user_id AND firsts.first_dt = h.eff_dt
LEFT JOIN made ON made.user_id = firsts.user_id
UNION ALL BY NAME
SELECT user_id, since AS eff_dt, DATE '2099-12-31' AS exp_dt, TRUE AS placeholder
FROM made WHERE user_id NOT IN (SELECT user_id FROM firsts)
"""

# Users whom no later snapshot holds are erased.
KEPT_AFTER = "20181231"


def publish_erasure(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write history and snapshots without the erased users to ``root`` and return the
    reviews, detached from them. The tables themselves stay as they are."""
    t = Tables(spark, tables_dir)
    found = erasure.departed(t.user_history, t.user_snapshots, users.KEY, F.col("snap_date") > KEPT_AFTER)
    write_orc(found, f"{root}/erased")
    gone = spark.read.schema(found.schema).orc(f"{root}/erased")
    write_orc(erasure.without(t.user_history, gone, users.KEY), f"{root}/user_history")
    write_orc(erasure.without(t.user_snapshots, gone, users.KEY), f"{root}/user_snapshots")
    return erasure.detached(t.user_reviews, gone, users.KEY, ["text"], hot=hot_keys(t.user_reviews, users.KEY))


def erase_departed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase users who left before 2019 from history and snapshots. Their reviews stay, without
    user and text, so no business's figures change."""
    return publish_erasure(spark, tables_dir, scratch_root(spark, "users_erased"))


ERASE_DEPARTED_USERS_SQL = f"""
WITH erased AS (
  SELECT user_id FROM user_history WHERE user_id IS NOT NULL
  UNION SELECT user_id FROM user_snapshots WHERE user_id IS NOT NULL
  EXCEPT SELECT user_id FROM user_snapshots WHERE snap_date > '{KEPT_AFTER}'
)
SELECT r.* REPLACE (CASE WHEN e.user_id IS NULL THEN r.user_id END AS user_id, CASE WHEN e.user_id IS NULL THEN text END AS text)
FROM user_reviews r LEFT JOIN erased e ON e.user_id = r.user_id
"""

EXPORT_COLUMNS = ("user_id", "name", "yelping_since", "useful", "elite", "average_stars", "eff_dt", "exp_dt")


def history_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the history as CSV files for readers outside the cluster; the records are read
    back from the files."""
    folder = scratch_root(spark, "user_hist_csv_export")
    export_csv(Tables(spark, tables_dir).user_history, folder, EXPORT_COLUMNS)
    return read_export(spark, folder, EXPORT_COLUMNS)


HISTORY_CSV_EXPORT_SQL = f"SELECT {', '.join(f'{c}::VARCHAR AS {c}' for c in EXPORT_COLUMNS)} FROM user_history"
