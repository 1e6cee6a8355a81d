"""Multi-run jobs over the monthly user snapshots: rebuilds, catch-up, monitoring.

Each run publishes its history into a store in the session's checkpoint folder,
and the next run reads the published open versions back. The lineage of a run
therefore never includes earlier runs, and the work per run is proportional to
the open versions plus the snapshot, not to the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimtrail import jobs, users
from dimtrail.operators import checks, scd2
from dimtrail.sources.catalog import planned, publish_table, table_name
from dimtrail.sources.store import ORC_OPTIONS, HistoryStore, scratch_root
from dimtrail.sources.tables import Tables, table_path


def _inputs(tables_dir: str, *names: str) -> list[str]:
    return [table_path(tables_dir, n) for n in names]


def rebuild(
    spark: SparkSession,
    tables_dir: str,
    *,
    spec=users.SPEC,
    files: bool = False,
    quarantine: bool = False,
    name: str = "user_hist_rebuild",
    include: Callable[[str], bool] = lambda d: True,
    snapshots: DataFrame | None = None,
):
    """Initial load of the earliest snapshot, then every later snapshot merged in
    date order. Without ``quarantine`` the first invalid snapshot stops the job and
    the history stays as of the previous date. ``include`` says which run dates take part.
    ``snapshots`` may hold the rows of the snapshot table in another layout. Returns the store and run reports."""
    snaps = Tables(spark, tables_dir).user_snapshots if snapshots is None else snapshots
    dates = [d for d in users.snapshot_dates(snaps) if include(d)]
    store = HistoryStore(spark, scratch_root(spark, name), spec, inputs=_inputs(tables_dir, "user_snapshots"))
    if files:
        def snapshot_of(d):
            return users.delivered(snaps, d, distinct=False)
        layout = users.FILE_HISTORY_COLUMNS
    else:
        def snapshot_of(d):
            return users.snapshot_for_run(snaps, d)
        layout = users.HISTORY_COLUMNS
    first = dates[0]
    quarantine_dir = f"{store.root}/_quarantine" if quarantine else None
    jobs.first_run(
        store, snapshot_of(first), first, columns=layout, quarantine=quarantine, quarantine_dir=quarantine_dir
    )
    store.record(first, "first_run", "published")
    reports = jobs.catch_up(
        store, snapshot_of, dates[1:], quarantine=quarantine, quarantine_dir=quarantine_dir,
        rejected_dir=f"{store.root}/_rejected",
    )
    return store, reports


def scd2_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the table-based history from all snapshots, stopping at the first
    snapshot with NULL or conflicting keys."""
    store, _ = rebuild(spark, tables_dir)
    return store.read()


def scd2_replay_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the file-based history: delivered layout, 15 tracked columns compared
    at double precision, each version written as ORC through a fresh directory."""
    store, _ = rebuild(spark, tables_dir, spec=users.FILE_SPEC, files=True, name="user_hist_orc_rebuild")
    return store.read()


def scd2_replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild from all twelve snapshots, setting NULL and conflicting keys aside
    (written per date with their reason) instead of stopping."""
    store, reports = rebuild(spark, tables_dir, quarantine=True, name="user_hist_rebuild_q")
    jobs.all_published(reports)
    return store.read()


LATE_SNAPSHOT, MONTH_BEFORE, FAULTY_SNAPSHOT = "20181231", "20190131", "20190228"


def _by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user snapshots with a folder for each date. A correction repeats many runs, and
    each then reads the rows of its own date only."""
    snaps, folder = Tables(spark, tables_dir).user_snapshots, scratch_root(spark, "user_snapshots")
    snaps.write.mode("errorifexists").options(**ORC_OPTIONS).partitionBy("snap_date").orc(folder)
    return spark.read.schema(snaps.schema).orc(folder)


def _corrected(
    spark, tables_dir, since: str, at_first: Callable, now: Callable, redelivered: Callable | None = None,
    meanwhile: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """A history before and after its correction in a catalog table from ``since`` on.
    ``at_first`` and ``now`` say which run dates count before and after; the run of
    ``meanwhile`` is published while the correction is prepared. ``redelivered`` makes the
    new delivery of ``since`` from all snapshots."""
    snaps = _by_date(spark, tables_dir)
    anew = redelivered(snaps) if redelivered else snaps
    snapshot_of = lambda d: users.snapshot_for_run(anew if d == since else snaps, d)
    dates = users.snapshot_dates(snaps)
    store, reports = rebuild(spark, tables_dir, quarantine=True, name="user_hist_corrected", include=at_first, snapshots=snaps)
    jobs.all_published(reports)
    table, applied = table_name("user_hist"), [d for d in dates if d != meanwhile]
    options = {"quarantine": True, "quarantine_dir": f"{store.root}/_quarantine"}
    correction = (spark, table, snapshot_of, lambda: [d for d in applied if now(d)], since, users.SPEC, store.root)
    publish_table(spark, table, store.read(), store.root)
    try:
        prepared = jobs.prepare_correction(*correction, **options)
        if meanwhile:
            jobs.monthly_run_on_table(spark, table, users.snapshot_for_run(snaps, meanwhile), meanwhile, users.SPEC, store.root, **options)
            applied.append(meanwhile)
        jobs.correct_on_table(*correction, prepared=prepared, **options)
        return store.read(), planned(spark.table(table))
    finally:
        spark.sql(f"DROP TABLE {table}")  # external: the files stay for the rows returned


def around_late_snapshot(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The history without the snapshot of 2018-12-31 and, after that came late, with it."""
    return _corrected(spark, tables_dir, LATE_SNAPSHOT, lambda d: d != LATE_SNAPSHOT, lambda d: True)


def late_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the snapshot of 2018-12-31, which arrives after all later ones, into the history."""
    return around_late_snapshot(spark, tables_dir)[1]


def around_withdrawal(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The history with the partial extract of 2019-02-28 and, after its withdrawal, without it."""
    return _corrected(spark, tables_dir, FAULTY_SNAPSHOT, lambda d: True, lambda d: d != FAULTY_SNAPSHOT)


def withdraw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the partial extract of 2019-02-28, which closed many versions wrongly, back
    out of the history."""
    return around_withdrawal(spark, tables_dir)[1]


def snapshot_redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the partial extract of 2019-02-28 by a complete delivery while the latest
    monthly run is being published: the correction notices the run and keeps it.

    The new delivery is the partial one with the users that it lacks as they were a month
    before.
    """
    def complete(snaps: DataFrame) -> DataFrame:
        partial = snaps.where(F.col("snap_date") == FAULTY_SNAPSHOT)
        before = snaps.where((F.col("snap_date") == MONTH_BEFORE) & F.col("user_id").isNotNull())
        missing = before.join(partial.select("user_id"), "user_id", "left_anti")
        return partial.unionByName(missing.withColumn("snap_date", F.lit(FAULTY_SNAPSHOT)))

    latest = users.snapshot_dates(Tables(spark, tables_dir).user_snapshots)[-1]
    return _corrected(
        spark, tables_dir, FAULTY_SNAPSHOT, lambda d: d != latest, lambda d: True,
        redelivered=complete, meanwhile=latest,
    )[1]


def _from_published(spark, tables_dir, name, quarantine):
    t = Tables(spark, tables_dir)
    snaps = t.user_snapshots
    store = HistoryStore(
        spark, scratch_root(spark, name), users.SPEC, inputs=_inputs(tables_dir, "user_history", "user_snapshots")
    )
    jobs.import_history(store, t.user_history)
    start = store.row_counts()
    dates = users.snapshot_dates(snaps)
    quarantine_dir = f"{store.root}/_quarantine" if quarantine else None
    reports = jobs.catch_up(
        store, lambda d: users.snapshot_for_run(snaps, d), dates,
        quarantine=quarantine, quarantine_dir=quarantine_dir, rejected_dir=f"{store.root}/_rejected",
    )
    return store, reports, start


def monthly_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every pending monthly snapshot to the published history, one run per
    date, stopping at the first invalid snapshot; each run's outcome is logged."""
    store, _, _ = _from_published(spark, tables_dir, "user_hist_catch_up", quarantine=False)
    return store.read()


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("snap_date", T.StringType()),
        *[
            T.StructField(c, T.LongType())
            for c in (
                "snapshot_keys", "quarantined_keys", "new", "changed", "unchanged",
                "deleted", "history_rows", "current_rows",
            )
        ],
    ]
)


def change_counts_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring of every monthly run from the published history with quarantine:
    class counts, quarantined keys and history size after each run.

    The counts are observed while each run writes its history, so monitoring
    costs no extra pass over the data.
    """
    store, reports, _ = _from_published(spark, tables_dir, "user_hist_monitor", quarantine=True)
    rows = []
    for r in jobs.all_published(reports):
        if r.status != "published":
            continue
        c = r.counts
        history_rows, current_rows = store.row_counts(r.run_date)
        rows.append(
            (
                r.run_date.strftime("%Y%m%d"),
                c[scd2.NEW] + c[scd2.CHANGED] + c[scd2.UNCHANGED],
                c[scd2.QUARANTINED],
                c[scd2.NEW], c[scd2.CHANGED], c[scd2.UNCHANGED], c[scd2.DELETED],
                history_rows, current_rows,
            )
        )
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def monthly_rerun_noop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 2018-07-31 twice with the same snapshot: the second run recognises the
    rerun, changes nothing and publishes nothing."""
    t = Tables(spark, tables_dir)
    store = HistoryStore(
        spark, scratch_root(spark, "user_hist_rerun"), users.SPEC,
        inputs=_inputs(tables_dir, "user_history", "user_snapshots"),
    )
    jobs.import_history(store, t.user_history)
    snapshot = users.snapshot_for_run(t.user_snapshots, "20180731")
    first = jobs.monthly_run(store, snapshot, "20180731")
    second = jobs.monthly_run(store, snapshot, "20180731")
    if first.status != "published" or second.status != "noop":
        raise scd2.RunRejected(f"unexpected outcomes {first.status}, {second.status}")
    return store.read()


def publish_staged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the 2018-07-31 history as a new version named by its run date; readers
    switch only when it is complete, and republishing the same run is a no-op."""
    return monthly_rerun_noop(spark, tables_dir)


def snapshot_key_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: rows, distinct rows, NULL-key rows, conflicting keys, and
    whether it may be merged."""
    return checks.key_report(Tables(spark, tables_dir).user_snapshots, [users.KEY])


SNAPSHOT_KEY_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_snapshots),
k AS (SELECT snap_date, user_id, COUNT(*) AS n FROM d GROUP BY ALL)
SELECT r.snap_date, r.rows, r.distinct_rows, r.null_key_rows, r.conflicting_keys,
       r.null_key_rows = 0 AND r.conflicting_keys = 0 AS valid
FROM (
  SELECT a.snap_date, a.rows,
         (SELECT COUNT(*) FROM d WHERE d.snap_date = a.snap_date) AS distinct_rows,
         (SELECT COUNT(*) FROM d WHERE d.snap_date = a.snap_date AND user_id IS NULL) AS null_key_rows,
         (SELECT COUNT(*) FROM k WHERE k.snap_date = a.snap_date AND user_id IS NOT NULL AND n >= 2) AS conflicting_keys
  FROM (SELECT snap_date, COUNT(*) AS rows FROM user_snapshots GROUP BY snap_date) a
) r
"""


def snapshot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct snapshot rows with a NULL key or a key on conflicting rows, with the reason."""
    snaps = Tables(spark, tables_dir).user_snapshots
    return checks.quarantine(snaps, [users.KEY], by=["snap_date"])


SNAPSHOT_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_snapshots)
SELECT *, 'null_key' AS reason FROM d WHERE user_id IS NULL
UNION ALL
SELECT *, 'conflicting_key' FROM d
WHERE (snap_date, user_id) IN (
  SELECT (snap_date, user_id) FROM d WHERE user_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2
)
"""

def _runs_sql(last: str, tracked, files: bool = False, after: str | None = None) -> str:
    """The history built by runs up to ``last``, as runs of equal tracked values.

    A version starts when a key appears, reappears after an absence or changes a
    tracked value, and ends the day before the next such event; its attributes are
    those of its first snapshot. With ``after`` the runs continue the published
    history: its open versions act as the state before the first snapshot after
    that date, and its closed versions pass through.
    """
    if files:
        cols = ", ".join(users.SNAPSHOT_COLUMNS)
        conformed, tail, proc = cols, "", ""
    else:
        conformed = _conformed_columns()
        tail = ", proc_dt"
        proc = ", g.proc_dt"
    value_cols = users.SNAPSHOT_COLUMNS if files else users.HISTORY_VALUE_COLUMNS
    picked = ", ".join(f"g.{c}" for c in value_cols)
    low = f"snap_date > '{after}' AND " if after else ""
    seed = (
        f"""
  UNION ALL
  SELECT 0 AS k, {", ".join(users.HISTORY_VALUE_COLUMNS)}, proc_dt, eff_dt AS h_eff
  FROM user_history WHERE exp_dt = DATE '2099-12-31'"""
        if after
        else ""
    )
    passthrough = (
        "\nUNION ALL\nSELECT * FROM user_history WHERE exp_dt IS DISTINCT FROM DATE '2099-12-31'" if after else ""
    )
    return f"""
WITH dates AS (
  SELECT snap_date, ROW_NUMBER() OVER (ORDER BY snap_date) AS k
  FROM (SELECT DISTINCT snap_date FROM user_snapshots WHERE {low}snap_date <= '{last}')
), c AS (
  SELECT dates.k, {conformed}, CAST(NULL AS DATE) AS h_eff
  FROM (SELECT DISTINCT * FROM user_snapshots) s JOIN dates USING (snap_date){seed}
), t AS (
  SELECT *, ROW({", ".join(tracked)}) AS tr FROM c
), m AS (
  SELECT *, LAG(k) OVER w AS prev_k, LAG(tr) OVER w AS prev_tr
  FROM t WINDOW w AS (PARTITION BY user_id ORDER BY k)
), g AS (
  SELECT *, SUM(CASE WHEN prev_k IS NULL OR prev_k <> k - 1 OR prev_tr IS DISTINCT FROM tr THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY k) AS grp
  FROM m
), v AS (
  SELECT user_id, grp, MIN(k) AS k0, MAX(k) AS k1 FROM g GROUP BY user_id, grp
)
SELECT {picked},
       CASE WHEN v.k0 = 0 THEN g.h_eff ELSE STRPTIME(d0.snap_date, '%Y%m%d')::DATE END AS eff_dt,
       CASE WHEN v.k1 = (SELECT MAX(k) FROM dates) THEN DATE '2099-12-31'
            ELSE STRPTIME(d1.snap_date, '%Y%m%d')::DATE - 1 END AS exp_dt{proc}
FROM v JOIN g ON g.user_id = v.user_id AND g.k = v.k0
LEFT JOIN dates d0 ON d0.k = v.k0
LEFT JOIN dates d1 ON d1.k = v.k1 + 1{passthrough}
"""


def _conformed_columns() -> str:
    out = []
    for c in users.HISTORY_VALUE_COLUMNS:
        if c == "yelping_since":
            out.append("TRY_CAST(NULLIF(yelping_since, '') AS DATE) AS yelping_since")
        elif c == "average_stars":
            out.append("CAST(average_stars AS FLOAT) AS average_stars")
        else:
            out.append(c)
    return ", ".join(out) + ", date AS proc_dt"


# Rebuild from the first snapshot; it stops before 2019-03-31, whose keys are invalid.
SCD2_REPLAY_SQL = _runs_sql("20190228", users.TRACKED)

# The file-based rebuild: delivered layout, 15 tracked columns at double precision.
SCD2_REPLAY_FILES_SQL = _runs_sql("20190228", users.TRACKED_SHORT, files=True)

# Catch-up from the published history (last run 2018-06-30) until the invalid snapshot.
MONTHLY_CATCH_UP_SQL = _runs_sql("20190228", users.TRACKED, after="20180630")


def quarantine_runs_sql(last: str, after: str | None = None, without: str | None = None) -> str:
    """Runs with quarantine: a key on two or more distinct rows of a snapshot is
    transparent for that date (its open version carries through), NULL keys are
    ignored. Versions are runs of equal tracked values within an island of
    consecutive dates where the key is present or quarantined; a version ends the
    day before the next run of its island starts, or the day before the first
    date after its island, or stays open when the island reaches the last date."""
    low = f"snap_date > '{after}' AND " if after else f"snap_date <> '{without}' AND " if without else ""
    seed = (
        f"""
  UNION ALL
  SELECT 0 AS k, FALSE AS q, {", ".join(users.HISTORY_VALUE_COLUMNS)}, proc_dt, eff_dt AS h_eff
  FROM user_history WHERE exp_dt = DATE '2099-12-31'"""
        if after
        else ""
    )
    passthrough = (
        "\nUNION ALL\nSELECT * FROM user_history WHERE exp_dt IS DISTINCT FROM DATE '2099-12-31'" if after else ""
    )
    picked = ", ".join(f"g.{c}" for c in users.HISTORY_VALUE_COLUMNS)
    return f"""
WITH dates AS (
  SELECT snap_date, ROW_NUMBER() OVER (ORDER BY snap_date) AS k
  FROM (SELECT DISTINCT snap_date FROM user_snapshots WHERE {low}snap_date <= '{last}')
), raw AS (
  SELECT DISTINCT * FROM user_snapshots WHERE user_id IS NOT NULL
), per AS (
  SELECT snap_date, user_id, COUNT(*) AS n FROM raw GROUP BY snap_date, user_id
), c AS (
  SELECT dates.k, per.n > 1 AS q, {_conformed_columns()}, CAST(NULL AS DATE) AS h_eff
  FROM raw JOIN per USING (snap_date, user_id) JOIN dates USING (snap_date){seed}
), o AS (
  SELECT DISTINCT ON (user_id, k) * FROM c ORDER BY user_id, k
), isl AS (
  SELECT *, k - ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY k) AS island FROM o
), ie AS (
  SELECT user_id, island, MAX(k) AS island_end FROM isl GROUP BY user_id, island
), pr AS (
  SELECT isl.*, ie.island_end, ROW({", ".join(users.TRACKED)}) AS tr
  FROM isl JOIN ie USING (user_id, island) WHERE NOT q
), m AS (
  SELECT *, LAG(tr) OVER w AS prev_tr, LAG(island) OVER w AS prev_island
  FROM pr WINDOW w AS (PARTITION BY user_id ORDER BY k)
), g AS (
  SELECT *, SUM(CASE WHEN prev_island IS NULL OR prev_island <> island OR prev_tr IS DISTINCT FROM tr
                     THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY k) AS grp
  FROM m
), v AS (
  SELECT user_id, grp, MIN(k) AS k0, ANY_VALUE(island) AS island, ANY_VALUE(island_end) AS island_end
  FROM g GROUP BY user_id, grp
), n AS (
  SELECT *, LEAD(k0) OVER w AS next_k0, LEAD(island) OVER w AS next_island
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY k0)
)
SELECT {picked},
       CASE WHEN n.k0 = 0 THEN g.h_eff ELSE STRPTIME(d0.snap_date, '%Y%m%d')::DATE END AS eff_dt,
       CASE WHEN n.next_island = n.island THEN STRPTIME(dn.snap_date, '%Y%m%d')::DATE - 1
            WHEN n.island_end = (SELECT MAX(k) FROM dates) THEN DATE '2099-12-31'
            ELSE STRPTIME(de.snap_date, '%Y%m%d')::DATE - 1 END AS exp_dt,
       g.proc_dt
FROM n JOIN g ON g.user_id = n.user_id AND g.k = n.k0
LEFT JOIN dates d0 ON d0.k = n.k0
LEFT JOIN dates dn ON dn.k = n.next_k0
LEFT JOIN dates de ON de.k = n.island_end + 1{passthrough}
"""


# Rebuild through all twelve snapshots with quarantine of bad keys.
SCD2_REPLAY_QUARANTINE_SQL = quarantine_runs_sql("20190630")

# A late snapshot leaves the same history as one that came in time, a withdrawn one no trace.
LATE_SNAPSHOT_MERGE_SQL = SCD2_REPLAY_QUARANTINE_SQL
WITHDRAW_SNAPSHOT_SQL = quarantine_runs_sql("20190630", without=FAULTY_SNAPSHOT)

# The complete delivery takes the place of the partial one before all runs.
SNAPSHOT_REDELIVERY_SQL = "WITH delivered AS (SELECT * FROM user_snapshots), " + SCD2_REPLAY_QUARANTINE_SQL.lstrip().removeprefix("WITH ").replace(
    "user_snapshots", f"""(
  SELECT * FROM delivered UNION ALL
  SELECT * REPLACE ('{FAULTY_SNAPSHOT}' AS snap_date) FROM delivered
  WHERE snap_date = '{MONTH_BEFORE}' AND user_id IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM delivered WHERE snap_date = '{FAULTY_SNAPSHOT}' AND user_id IS NOT NULL)
)"""
)

# The published history continued through every snapshot with quarantine of bad keys.
FROM_PUBLISHED_WITH_QUARANTINE_SQL = quarantine_runs_sql("20190630", after="20180630")

# Per run date D of the published history continued with quarantine: keys opened
# on D, closed on D-1, carried through D, and quarantined in S(D); history sizes
# are the versions started by D and those valid on D.
CHANGE_COUNTS_PER_RUN_SQL = (
    "WITH h AS (" + FROM_PUBLISHED_WITH_QUARANTINE_SQL + """),
d AS (
  SELECT snap_date, STRPTIME(snap_date, '%Y%m%d')::DATE AS day
  FROM (SELECT DISTINCT snap_date FROM user_snapshots WHERE snap_date > '20180630')
), qk AS (
  SELECT snap_date, user_id FROM (SELECT DISTINCT * FROM user_snapshots WHERE user_id IS NOT NULL)
  GROUP BY snap_date, user_id HAVING COUNT(*) > 1
), opened AS (
  SELECT DISTINCT d.snap_date, h.user_id FROM d JOIN h ON h.eff_dt = d.day
), closed AS (
  SELECT DISTINCT d.snap_date, h.user_id FROM d JOIN h ON h.exp_dt = d.day - 1
), carried AS (
  SELECT DISTINCT d.snap_date, h.user_id FROM d JOIN h ON h.eff_dt < d.day AND h.exp_dt >= d.day
), counts AS (
  SELECT d.snap_date,
    (SELECT COUNT(*) FROM opened o WHERE o.snap_date = d.snap_date
       AND o.user_id IN (SELECT user_id FROM closed c WHERE c.snap_date = d.snap_date)) AS changed,
    (SELECT COUNT(*) FROM opened o WHERE o.snap_date = d.snap_date
       AND o.user_id NOT IN (SELECT user_id FROM closed c WHERE c.snap_date = d.snap_date)) AS new,
    (SELECT COUNT(*) FROM closed c WHERE c.snap_date = d.snap_date
       AND c.user_id NOT IN (SELECT user_id FROM opened o WHERE o.snap_date = d.snap_date)) AS deleted,
    (SELECT COUNT(*) FROM carried c WHERE c.snap_date = d.snap_date
       AND c.user_id NOT IN (SELECT user_id FROM qk WHERE qk.snap_date = d.snap_date)) AS unchanged,
    (SELECT COUNT(*) FROM qk WHERE qk.snap_date = d.snap_date) AS quarantined_keys,
    (SELECT COUNT(*) FROM h WHERE h.eff_dt <= d.day) AS history_rows,
    (SELECT COUNT(*) FROM h WHERE h.eff_dt <= d.day AND h.exp_dt >= d.day) AS current_rows
  FROM d
)
SELECT snap_date, new + changed + unchanged AS snapshot_keys, quarantined_keys, new, changed, unchanged, deleted,
       history_rows, current_rows
FROM counts
""")
