"""Monthly maintenance of the user dimension, as named queries over a tables folder.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
``user_history`` and ``user_snapshots`` tables, and returns a DataFrame. The
run date of the monthly queries is the month after the published history's
last run (2018-07-31). Jobs that publish write into a fresh store inside the
session's checkpoint directory and return what a reader of it sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail import jobs, users
from dimtrail.functions.compare import differing_columns
from dimtrail.functions.dates import parse_run_date, previous_day
from dimtrail.operators import scd2, scd2_sql
from dimtrail.sources.catalog import planned, publish_table, table_name
from dimtrail.sources.store import HistoryStore, scratch_root
from dimtrail.sources.tables import Tables, table_path

RUN_ARG = "20180731"
RUN_DATE = parse_run_date(RUN_ARG)
QUARANTINE_RUN_ARG = "20190331"


def _h_s(spark: SparkSession, tables_dir: str, run_arg: str = RUN_ARG):
    t = Tables(spark, tables_dir)
    return t.user_history, users.snapshot_for_run(t.user_snapshots, run_arg)


def _history_side(df: DataFrame, struct: str = "h") -> DataFrame:
    return df.select(*[F.col(struct)[c].alias(c) for c in users.HISTORY_COLUMNS])


def _opened(df: DataFrame, day: dt.date, extra=()) -> DataFrame:
    cols = []
    for c in users.HISTORY_COLUMNS:
        if c == "eff_dt":
            cols.append(F.lit(day).cast("date").alias(c))
        elif c == "exp_dt":
            cols.append(F.lit(users.SPEC.open_end).cast("date").alias(c))
        else:
            cols.append(F.col("s")[c].alias(c))
    return df.select(*cols, *extra)


def snapshot_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw snapshot conformed by name to the history's columns and types."""
    t = Tables(spark, tables_dir)
    return users.conform(users.delivered(t.user_snapshots, RUN_ARG))


SNAPSHOT_CONFORM_SQL = """
SELECT user_id, name, review_count,
       TRY_CAST(NULLIF(yelping_since, '') AS DATE) AS yelping_since,
       useful, funny, cool, fans, elite, CAST(average_stars AS FLOAT) AS average_stars,
       compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
       compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
       compliment_photos, date AS proc_dt
FROM (SELECT DISTINCT * EXCLUDE (snap_date) FROM user_snapshots WHERE snap_date = '20180731')
"""


def snapshot_change_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change class of every key current in the history or present in the snapshot."""
    h, s = _h_s(spark, tables_dir)
    return scd2.classify(h, s, users.SPEC).select("user_id", "change_class")


_CONFORMED = """user_id, name, review_count,
         TRY_CAST(NULLIF(yelping_since, '') AS DATE) AS yelping_since,
         useful, funny, cool, fans, elite, CAST(average_stars AS FLOAT) AS average_stars,
         compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
         compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
         compliment_photos, date AS proc_dt"""


def _s_and_cur(snap_date: str, tracked, quarantine: bool = False) -> str:
    """SQL prefix: ``s`` the conformed snapshot of ``snap_date``, ``cur`` the open
    versions, ``same`` the keys whose tracked values are all equal (NULL-safe) and,
    with ``quarantine``, ``bad`` the keys on two or more distinct rows."""
    equal = "\n    AND ".join(f"cur.{c} IS NOT DISTINCT FROM s.{c}" for c in tracked)
    raw = f"SELECT DISTINCT * EXCLUDE (snap_date) FROM user_snapshots WHERE snap_date = '{snap_date}'"
    if quarantine:
        keep = "WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM bad)"
        bad = f"bad AS (SELECT user_id FROM ({raw}) WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1),"
    else:
        keep, bad = "", "bad AS (SELECT NULL AS user_id WHERE FALSE),"
    return f"""
WITH {bad}
s AS (
  SELECT {_CONFORMED}
  FROM ({raw}) {keep}
), cur AS (
  SELECT * FROM user_history WHERE exp_dt = DATE '2099-12-31'
), same AS (
  SELECT cur.user_id FROM cur JOIN s USING (user_id)
  WHERE {equal}
)
"""


def _merge_sql(snap_date: str, run_date: str, closing: str, tracked, quarantine: bool = False) -> str:
    """SQL of the whole next history after merging one snapshot."""
    return _s_and_cur(snap_date, tracked, quarantine) + f"""
SELECT * FROM user_history WHERE exp_dt IS DISTINCT FROM DATE '2099-12-31'
UNION ALL
SELECT * FROM cur WHERE user_id IN (SELECT user_id FROM same) OR user_id IN (SELECT user_id FROM bad)
UNION ALL
SELECT * REPLACE (DATE '{closing}' AS exp_dt) FROM cur
WHERE user_id NOT IN (SELECT user_id FROM same) AND user_id NOT IN (SELECT user_id FROM bad)
UNION ALL
SELECT user_id, name, review_count, yelping_since, useful, funny, cool, fans, elite, average_stars,
       compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
       compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
       compliment_photos, DATE '{run_date}' AS eff_dt, DATE '2099-12-31' AS exp_dt, proc_dt
FROM s WHERE user_id NOT IN (SELECT user_id FROM same)
"""


# Conformed snapshot S(2018-07-31) and the current history rows, shared by the SQL below.
_S_AND_CUR = _s_and_cur("20180731", users.TRACKED)

SNAPSHOT_CHANGE_CLASSES_SQL = _S_AND_CUR + """
SELECT user_id,
       CASE WHEN c.user_id IS NULL THEN 'new'
            WHEN s.user_id IS NULL THEN 'deleted'
            WHEN user_id IN (SELECT user_id FROM same) THEN 'unchanged'
            ELSE 'changed' END AS change_class
FROM (SELECT user_id FROM cur) c FULL OUTER JOIN (SELECT user_id FROM s) s USING (user_id)
"""


def monthly_run_plan(spark: SparkSession, tables_dir: str, tracked=users.TRACKED) -> DataFrame:
    """The next history as one lazy plan (no publishing): closed rows pass through,
    current rows and the snapshot meet in one full outer join."""
    h, s = _h_s(spark, tables_dir)
    return scd2.merge(h, s, RUN_ARG, users.SPEC.with_tracked(tracked))


def monthly_run_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same next history computed by one parameterised Spark SQL statement over
    the history and the snapshot registered as views."""
    h, s = _h_s(spark, tables_dir)
    return scd2_sql.merge_views(spark, h, s, RUN_ARG, users.SPEC)


def first_run_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial load of 2018-07-31 as a lazy plan (no publishing): one row per key,
    failing on NULL or repeated keys, opened on the run date."""
    t = Tables(spark, tables_dir)
    snapshot = users.snapshot_for_run(t.user_snapshots, RUN_ARG)
    return scd2.initial_load(jobs.unique_rows(snapshot, users.SPEC), RUN_ARG, users.SPEC, columns=users.HISTORY_COLUMNS)


def _published_monthly(spark, tables_dir, run_arg=RUN_ARG, spec=users.SPEC, quarantine=False):
    t = Tables(spark, tables_dir)
    inputs = [table_path(tables_dir, "user_history"), table_path(tables_dir, "user_snapshots")]
    store = HistoryStore(spark, scratch_root(spark, "user_hist"), spec, inputs=inputs)
    jobs.import_history(store, t.user_history)
    quarantine_dir = f"{store.root}/_quarantine" if quarantine else None
    snapshot = users.snapshot_for_run(t.user_snapshots, run_arg)
    report = jobs.monthly_run(store, snapshot, run_arg, quarantine=quarantine, quarantine_dir=quarantine_dir)
    if report.status == "rejected":
        raise scd2.RunRejected(report.message)
    return store


def monthly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly merge of the 2018-07-31 snapshot, published safely; returns the new history."""
    return _published_monthly(spark, tables_dir).read()


MONTHLY_RUN_SQL = _merge_sql("20180731", "2018-07-31", "2018-07-30", users.TRACKED)


def _monthly_on_table(spark: SparkSession, tables_dir: str, refresh=()) -> DataFrame:
    t = Tables(spark, tables_dir)
    root, table = scratch_root(spark, "user_hist_named"), table_name("user_hist")
    snapshot = users.snapshot_for_run(t.user_snapshots, RUN_ARG)
    publish_table(spark, table, t.user_history, root)
    try:
        jobs.monthly_run_on_table(spark, table, snapshot, RUN_ARG, users.SPEC, root)
        if refresh:
            jobs.refresh_untracked_on_table(spark, table, snapshot, refresh, users.SPEC, root)
        return planned(spark.table(table).select(*t.user_history.columns))
    finally:
        spark.sql(f"DROP TABLE {table}")  # external: the files stay for the rows returned


def monthly_run_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same merge on a history that readers know as a catalog table."""
    return _monthly_on_table(spark, tables_dir)


MONTHLY_RUN_TABLE_SQL = MONTHLY_RUN_SQL


def history_refresh_untracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly merge, then names, elite years and joining dates of the open versions
    brought up to date without opening new versions."""
    return _monthly_on_table(spark, tables_dir, refresh=users.UNTRACKED)


HISTORY_REFRESH_UNTRACKED_SQL = f"""
WITH merged AS ({MONTHLY_RUN_SQL}),
s AS (SELECT DISTINCT user_id AS id, name AS new_name, elite AS new_elite,
             TRY_CAST(NULLIF(yelping_since, '') AS DATE) AS new_since
      FROM user_snapshots WHERE snap_date = '20180731')
SELECT m.* REPLACE (
  CASE WHEN s.id IS NULL THEN m.name ELSE s.new_name END AS name,
  CASE WHEN s.id IS NULL THEN m.elite ELSE s.new_elite END AS elite,
  CASE WHEN s.id IS NULL THEN m.yelping_since ELSE s.new_since END AS yelping_since)
FROM merged m LEFT JOIN s ON s.id = m.user_id AND m.exp_dt = DATE '2099-12-31'
"""


def scd2_tracked_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly merge tracking only 15 columns: changes in compliment_note or
    compliment_plain alone open nothing."""
    return _published_monthly(spark, tables_dir, spec=users.SPEC.with_tracked(users.TRACKED_SHORT)).read()


SCD2_TRACKED_SUBSET_SQL = _merge_sql("20180731", "2018-07-31", "2018-07-30", users.TRACKED_SHORT)


def monthly_run_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly merge of 2019-03-31 that sets NULL and conflicting keys aside."""
    return _published_monthly(spark, tables_dir, run_arg=QUARANTINE_RUN_ARG, quarantine=True).read()


MONTHLY_RUN_QUARANTINE_SQL = _merge_sql("20190331", "2019-03-31", "2019-03-30", users.TRACKED, quarantine=True)


def first_run_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial load of the 2018-07-31 snapshot into a new published history."""
    t = Tables(spark, tables_dir)
    inputs = [table_path(tables_dir, "user_snapshots")]
    store = HistoryStore(spark, scratch_root(spark, "user_hist_first"), users.SPEC, inputs=inputs)
    snapshot = users.snapshot_for_run(t.user_snapshots, RUN_ARG)
    jobs.first_run(store, snapshot, RUN_ARG, columns=users.HISTORY_COLUMNS)
    return store.read()


FIRST_RUN_LOAD_SQL = """
SELECT user_id, name, review_count,
       TRY_CAST(NULLIF(yelping_since, '') AS DATE) AS yelping_since,
       useful, funny, cool, fans, elite, CAST(average_stars AS FLOAT) AS average_stars,
       compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
       compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
       compliment_photos, DATE '2018-07-31' AS eff_dt, DATE '2099-12-31' AS exp_dt, date AS proc_dt
FROM (SELECT DISTINCT * EXCLUDE (snap_date) FROM user_snapshots WHERE snap_date = '20180731')
"""


def first_run_load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial load of the file-based variant: delivered columns plus validity, as ORC."""
    t = Tables(spark, tables_dir)
    inputs = [table_path(tables_dir, "user_snapshots")]
    store = HistoryStore(spark, scratch_root(spark, "user_hist_orc_first"), users.FILE_SPEC, inputs=inputs)
    snapshot = users.delivered(t.user_snapshots, RUN_ARG)
    jobs.first_run(store, snapshot, RUN_ARG, columns=users.FILE_HISTORY_COLUMNS)
    return store.read()


FIRST_RUN_LOAD_FILES_SQL = """
SELECT * EXCLUDE (snap_date), DATE '2018-07-31' AS eff_dt, DATE '2099-12-31' AS exp_dt
FROM (SELECT DISTINCT * FROM user_snapshots WHERE snap_date = '20180731')
"""


def _class_rows(spark, tables_dir, wanted):
    h, s = _h_s(spark, tables_dir)
    return scd2.classify(h, s, users.SPEC).where(F.col("change_class").isin(*wanted))


def scd2_carry_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current versions kept as stored because no tracked value changed."""
    return _history_side(_class_rows(spark, tables_dir, [scd2.UNCHANGED]))


SCD2_CARRY_UNCHANGED_SQL = _S_AND_CUR + "SELECT * FROM cur WHERE user_id IN (SELECT user_id FROM same)"


def _closed_at_run(df: DataFrame) -> DataFrame:
    return df.withColumn("exp_dt", F.lit(previous_day(RUN_DATE)).cast("date"))


def scd2_close_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superseded current versions of changed keys, ended the day before the run."""
    return _closed_at_run(_history_side(_class_rows(spark, tables_dir, [scd2.CHANGED])))


SCD2_CLOSE_CHANGED_SQL = _S_AND_CUR + """
SELECT * REPLACE (DATE '2018-07-30' AS exp_dt) FROM cur
WHERE user_id IN (SELECT user_id FROM s) AND user_id NOT IN (SELECT user_id FROM same)
"""


def scd2_close_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soft delete: current versions of keys absent from the full snapshot, ended."""
    return _closed_at_run(_history_side(_class_rows(spark, tables_dir, [scd2.DELETED])))


SCD2_CLOSE_MISSING_SQL = _S_AND_CUR + """
SELECT * REPLACE (DATE '2018-07-30' AS exp_dt) FROM cur
WHERE user_id NOT IN (SELECT user_id FROM s)
"""

_OPEN_SELECT = """
SELECT user_id, name, review_count, yelping_since, useful, funny, cool, fans, elite, average_stars,
       compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list,
       compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer,
       compliment_photos, DATE '2018-07-31' AS eff_dt, DATE '2099-12-31' AS exp_dt, proc_dt
"""


def scd2_open_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successor versions of changed keys, carrying all snapshot attributes."""
    return _opened(_class_rows(spark, tables_dir, [scd2.CHANGED]), RUN_DATE)


SCD2_OPEN_CHANGED_SQL = _S_AND_CUR + _OPEN_SELECT + """
FROM s WHERE user_id IN (SELECT user_id FROM cur) AND user_id NOT IN (SELECT user_id FROM same)
"""


def scd2_open_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First or renewed versions of snapshot keys without a current version."""
    return _opened(_class_rows(spark, tables_dir, [scd2.NEW]), RUN_DATE)


SCD2_OPEN_NEW_SQL = _S_AND_CUR + _OPEN_SELECT + """
FROM s WHERE user_id NOT IN (SELECT user_id FROM cur)
"""


def scd2_reopen_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that had left and are back: a fresh version after a validity gap, with the
    latest expiry of their closed versions."""
    h, s = _h_s(spark, tables_dir)
    new = scd2.classify(h, s, users.SPEC).where(F.col("change_class") == scd2.NEW)
    previous = (
        scd2.closed_rows(h, users.SPEC)
        .where(F.col("user_id").isNotNull() & F.col("exp_dt").isNotNull())
        .groupBy("user_id")
        .agg(F.max("exp_dt").alias("previous_exp_dt"))
    )
    # Join before expanding the struct into columns: Catalyst's constraint
    # inference grows with every alias that sits under a filter feeding a join.
    return _opened(new.join(previous, "user_id", "inner"), RUN_DATE, extra=["previous_exp_dt"])


SCD2_REOPEN_RETURNING_SQL = _S_AND_CUR + _OPEN_SELECT + """, p.previous_exp_dt
FROM s JOIN (SELECT user_id, MAX(exp_dt) AS previous_exp_dt FROM user_history
             WHERE exp_dt <> DATE '2099-12-31' GROUP BY user_id) p USING (user_id)
WHERE user_id NOT IN (SELECT user_id FROM cur)
"""


def scd2_retain_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed versions pass into the next history untouched, repeats included."""
    return scd2.closed_rows(Tables(spark, tables_dir).user_history, users.SPEC)


SCD2_RETAIN_CLOSED_SQL = "SELECT * FROM user_history WHERE exp_dt IS DISTINCT FROM DATE '2099-12-31'"


def history_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of every user, repeats as stored."""
    return scd2.current_rows(Tables(spark, tables_dir).user_history, users.SPEC)


HISTORY_CURRENT_ROWS_SQL = "SELECT * FROM user_history WHERE exp_dt = DATE '2099-12-31'"


def scd2_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each current version came from: opened by this run (snapshot extract
    date) or carried (its stored extract date)."""
    nxt = monthly_run_plan(spark, tables_dir)
    return scd2.current_rows(nxt, users.SPEC).select(
        "user_id", "eff_dt", "proc_dt", (F.col("eff_dt") == F.lit(RUN_DATE).cast("date")).alias("opened")
    )


SCD2_PROVENANCE_SQL = _S_AND_CUR + """
SELECT user_id, eff_dt, proc_dt, FALSE AS opened FROM cur WHERE user_id IN (SELECT user_id FROM same)
UNION ALL
SELECT user_id, DATE '2018-07-31', proc_dt, TRUE FROM s WHERE user_id NOT IN (SELECT user_id FROM same)
"""


def tracked_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For keys current and in the snapshot: whether all tracked columns are equal and
    the names of those that differ, in table order."""
    h, s = _h_s(spark, tables_dir)
    both = scd2.classify(h, s, users.SPEC).where(F.col("change_class").isin(scd2.CHANGED, scd2.UNCHANGED))
    diff = differing_columns(F.col("h"), F.col("s"), users.TRACKED)
    return both.select("user_id", (F.size(diff) == 0).alias("all_equal"), diff.alias("changed_columns"))


def untracked_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unchanged keys whose untracked name, yelping_since or elite differ, so the
    history keeps stale values for them."""
    h, s = _h_s(spark, tables_dir)
    same = scd2.classify(h, s, users.SPEC).where(F.col("change_class") == scd2.UNCHANGED)
    drift = differing_columns(F.col("h"), F.col("s"), users.UNTRACKED)
    return (
        same.select(
            "user_id",
            drift.alias("drift_columns"),
            F.col("h")["name"].alias("stored_name"),
            F.col("s")["name"].alias("snapshot_name"),
        ).where(F.size("drift_columns") > 0)
    )


TRACKED_COMPARE_SQL = _S_AND_CUR + """
SELECT user_id, user_id IN (SELECT user_id FROM same) AS all_equal,
       list_filter([""" + ", ".join(
    f"CASE WHEN cur.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in users.TRACKED
) + """], lambda x: x IS NOT NULL) AS changed_columns
FROM cur JOIN s USING (user_id)
"""

UNTRACKED_DRIFT_SQL = _S_AND_CUR + """
SELECT * FROM (
  SELECT user_id,
         list_filter([""" + ", ".join(
    f"CASE WHEN cur.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in users.UNTRACKED
) + """], lambda x: x IS NOT NULL) AS drift_columns,
         cur.name AS stored_name, s.name AS snapshot_name
  FROM cur JOIN s USING (user_id)
  WHERE user_id IN (SELECT user_id FROM same)
) WHERE len(drift_columns) > 0
"""


def stars_precision_false_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose 64-bit delivered rating differs from the stored 32-bit one only
    before narrowing, i.e. a change that exists only at double precision."""
    t = Tables(spark, tables_dir)
    cur = scd2.current_rows(t.user_history, users.SPEC).select(
        "user_id", F.col("average_stars").alias("history_stars")
    )
    snap = users.delivered(t.user_snapshots, RUN_ARG).select(
        "user_id", F.col("average_stars").alias("snapshot_stars")
    )
    return (
        cur.join(snap, "user_id")
        .where(
            (F.col("snapshot_stars") != F.col("history_stars").cast("double"))
            & (F.col("snapshot_stars").cast("float") == F.col("history_stars"))
        )
        .select("user_id", "history_stars", "snapshot_stars")
    )


STARS_PRECISION_FALSE_CHANGES_SQL = """
SELECT h.user_id, h.average_stars AS history_stars, s.average_stars AS snapshot_stars
FROM (SELECT * FROM user_history WHERE exp_dt = DATE '2099-12-31') h
JOIN (SELECT DISTINCT * FROM user_snapshots WHERE snap_date = '20180731') s USING (user_id)
WHERE s.average_stars <> CAST(h.average_stars AS DOUBLE)
  AND CAST(s.average_stars AS FLOAT) = h.average_stars
"""


def monthly_run_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row reconciling the 2018-07-31 run: snapshot keys, class counts and history
    sizes before and after, which must balance."""
    h, s = _h_s(spark, tables_dir)
    classes = scd2.classify(h, s, users.SPEC)
    counts = classes.agg(
        *[F.count(F.when(F.col("change_class") == c, 1)).alias(c) for c in (scd2.NEW, scd2.CHANGED, scd2.UNCHANGED, scd2.DELETED)],
        F.count(F.col("s")).alias("snapshot_keys"),
    )
    before = h.agg(F.count(F.lit(1)).alias("history_rows_before"))
    after = monthly_run_plan(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("history_rows_after"),
        F.count(F.when(F.col("exp_dt") == F.lit(users.SPEC.open_end).cast("date"), 1)).alias("current_rows_after"),
    )
    return counts.crossJoin(before).crossJoin(after).select(
        "snapshot_keys", "history_rows_before", "history_rows_after", "current_rows_after",
        "new", "changed", "unchanged", "deleted",
    )


MONTHLY_RUN_RECONCILIATION_SQL = _S_AND_CUR + """
, cls AS (
  SELECT user_id,
         CASE WHEN c.user_id IS NULL THEN 'new' WHEN s.user_id IS NULL THEN 'deleted'
              WHEN user_id IN (SELECT user_id FROM same) THEN 'unchanged' ELSE 'changed' END AS k
  FROM (SELECT user_id FROM cur) c FULL OUTER JOIN (SELECT user_id FROM s) s USING (user_id)
)
SELECT (SELECT COUNT(DISTINCT user_id) FROM s) AS snapshot_keys,
       (SELECT COUNT(*) FROM user_history) AS history_rows_before,
       (SELECT COUNT(*) FROM user_history) + COUNT(*) FILTER (WHERE k IN ('new', 'changed')) AS history_rows_after,
       COUNT(*) FILTER (WHERE k <> 'deleted') AS current_rows_after,
       COUNT(*) FILTER (WHERE k = 'new') AS new,
       COUNT(*) FILTER (WHERE k = 'changed') AS changed,
       COUNT(*) FILTER (WHERE k = 'unchanged') AS unchanged,
       COUNT(*) FILTER (WHERE k = 'deleted') AS deleted
FROM cls
"""


# The lazy plans return what their published jobs return.
MONTHLY_RUN_PLAN_SQL = MONTHLY_RUN_SQL
FIRST_RUN_PLAN_SQL = FIRST_RUN_LOAD_SQL
