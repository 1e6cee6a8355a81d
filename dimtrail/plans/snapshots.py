"""Named queries comparing the monthly user snapshots with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimtrail import users
from dimtrail.operators import snapshots as snap
from dimtrail.operators.scd2 import key_profile
from dimtrail.sources.tables import Tables


def _tracked_values():
    return [
        (F.col(c).cast("float") if c == "average_stars" else F.col(c)).alias(c) for c in users.TRACKED
    ]


def _profiles(spark, tables_dir):
    s = Tables(spark, tables_dir).user_snapshots
    dates = users.snapshot_dates(s)
    prof = snap.profiles(s, users.KEY, dates, _tracked_values(), list(users.SNAPSHOT_COLUMNS))
    return prof, dates


def _with_dates(df: DataFrame, spark, dates) -> DataFrame:
    # One row per snapshot date: a broadcast of proven size.
    return df.join(F.broadcast(snap.date_index(spark, dates)), "k")


# Cumulative counters and the names of their increases.
GROWTH = {"review_count": "new_reviews", "useful": "new_useful", "funny": "new_funny", "cool": "new_cool", "fans": "new_fans"}


def user_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user's cumulative counters gained since their previous snapshot, so that
    activity can be summed over any period. Users on conflicting rows count as absent."""
    s = Tables(spark, tables_dir).user_snapshots.where(F.col(users.KEY).isNotNull())
    per_date = key_profile(s, [users.KEY, "snap_date"], users.SNAPSHOT_COLUMNS, "row").where(F.col("row").eqNullSafe(F.col("row_hi")))
    by_user = Window.partitionBy(users.KEY).orderBy("snap_date")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    grown = per_date.select(users.KEY, "snap_date", *[F.col("row")[c].cast("long").alias(c) for c in GROWTH]).select(
        users.KEY,
        "snap_date",
        F.lag("snap_date").over(by_user).alias("previous_date"),
        *[(F.col(c) - F.last(c, ignorenulls=True).over(before)).alias(new) for c, new in GROWTH.items()],
    )
    return grown.where(F.col("previous_date").isNotNull())


USER_MONTHLY_GROWTH_SQL = """
WITH p AS (SELECT ANY_VALUE(d) AS r FROM (SELECT DISTINCT * FROM user_snapshots WHERE user_id IS NOT NULL) d
           GROUP BY d.user_id, d.snap_date HAVING COUNT(*) = 1),
s AS (SELECT r.user_id, r.snap_date, r.review_count, r.useful, r.funny, r.cool, r.fans FROM p)
SELECT * FROM (
  SELECT user_id, snap_date, LAG(snap_date) OVER (PARTITION BY user_id ORDER BY snap_date) AS previous_date,
""" + ", ".join(
    f"{c} - LAST_VALUE({c} IGNORE NULLS) OVER w AS {new}" for c, new in GROWTH.items()
) + """
  FROM s WINDOW w AS (PARTITION BY user_id ORDER BY snap_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) WHERE previous_date IS NOT NULL
"""


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who first appeared in a snapshot, how many each later snapshot still has."""
    s = Tables(spark, tables_dir).user_snapshots
    dates = F.array(*[F.lit(d) for d in users.snapshot_dates(s)])
    present = s.where(F.col(users.KEY).isNotNull()).groupBy(users.KEY).agg(F.array_sort(F.collect_set("snap_date")).alias("seen"))
    counts = present.select(F.col("seen")[0].alias("cohort"), F.explode("seen").alias("snap_date")).groupBy("cohort", "snap_date").count()
    by_date = counts.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("snap_date", "count"))).alias("counts"))
    return (
        by_date.select("cohort", "counts", F.explode(F.filter(dates, lambda d: d >= F.col("cohort"))).alias("snap_date"))
        .select(
            "cohort",
            "snap_date",
            F.col("counts")[F.col("cohort")].alias("cohort_users"),
            F.coalesce(F.try_element_at("counts", F.col("snap_date")), F.lit(0)).cast("long").alias("present_users"),
        )
        .withColumn("retention", F.col("present_users") / F.col("cohort_users"))
    )


USER_RETENTION_COHORTS_SQL = """
WITH p AS (SELECT DISTINCT user_id, snap_date FROM user_snapshots WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(snap_date) AS cohort FROM p GROUP BY user_id),
c AS (SELECT cohort, COUNT(*) AS cohort_users FROM f GROUP BY cohort),
n AS (SELECT cohort, snap_date, COUNT(*) AS n FROM p JOIN f USING (user_id) GROUP BY ALL)
SELECT c.cohort, d.snap_date, c.cohort_users, COALESCE(n.n, 0) AS present_users,
       COALESCE(n.n, 0)::DOUBLE / c.cohort_users AS retention
FROM c JOIN (SELECT DISTINCT snap_date FROM user_snapshots) d ON d.snap_date >= c.cohort
LEFT JOIN n ON n.cohort = c.cohort AND n.snap_date = d.snap_date
"""


def snapshot_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered column of every snapshot in figures, so that a column that turns NULL
    or changes its range is noticed before it opens false versions."""
    rows = users.delivered(Tables(spark, tables_dir).user_snapshots)
    return snap.column_profile(rows, "snap_date", users.SNAPSHOT_COLUMNS)


def _column_profile_sql() -> str:
    def figures(c: str) -> str:
        text = users.DELIVERED_TYPES[c].simpleString() == "string"
        blanks = f"COUNT(*) FILTER (WHERE TRIM({c}) = '')" if text else "0"
        numbers = "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE" if text else f"MIN({c})::DOUBLE, MAX({c})::DOUBLE, AVG({c}::DOUBLE)"
        return f"""
SELECT snap_date, '{c}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({c}) AS nulls, {blanks} AS blanks,
       COUNT(DISTINCT {c}) AS distinct_values, {numbers} FROM s GROUP BY snap_date"""

    return "WITH s AS (SELECT DISTINCT * FROM user_snapshots)" + "\nUNION ALL".join(map(figures, users.SNAPSHOT_COLUMNS))


# Each column is profiled by a statement of its own.
SNAPSHOT_COLUMN_PROFILE_SQL = _column_profile_sql()


def snapshot_diff_adjacent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key's change class between each snapshot and the previous one."""
    prof, dates = _profiles(spark, tables_dir)
    classes = snap.adjacent_classes(prof, users.KEY, len(dates))
    return _with_dates(classes, spark, dates).select("snap_date", "user_id", "change_class")


# Snapshots numbered in date order, keys profiled per date; shared by the SQL below.
_PROFILES = """
WITH d AS (SELECT snap_date, ROW_NUMBER() OVER (ORDER BY snap_date) AS k FROM (SELECT DISTINCT snap_date FROM user_snapshots)),
s AS (SELECT DISTINCT * FROM user_snapshots WHERE user_id IS NOT NULL),
p AS (
  SELECT d.k, s.snap_date, s.user_id, COUNT(*) > 1 AS conflict,
         ANY_VALUE(ROW(review_count, useful, funny, cool, fans, CAST(average_stars AS FLOAT), compliment_hot,
                       compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note,
                       compliment_plain, compliment_cool, compliment_funny, compliment_writer,
                       compliment_photos)) AS t
  FROM s JOIN d USING (snap_date) GROUP BY ALL
),
pairs AS (
  SELECT d.k, d.snap_date, cur.user_id AS cu, prv.user_id AS pu, cur.t AS ct, prv.t AS pt,
         cur.conflict AS cc, prv.conflict AS pc
  FROM d JOIN p cur ON cur.k = d.k
  FULL OUTER JOIN p prv ON prv.k = d.k - 1 AND prv.user_id = cur.user_id
  WHERE d.k > 1
  UNION ALL
  SELECT d.k, d.snap_date, NULL, prv.user_id, NULL, prv.t, NULL, prv.conflict
  FROM d JOIN p prv ON prv.k = d.k - 1
  WHERE NOT EXISTS (SELECT 1 FROM p c WHERE c.k = d.k AND c.user_id = prv.user_id)
)
"""

SNAPSHOT_DIFF_ADJACENT_SQL = _PROFILES + """
SELECT snap_date, COALESCE(cu, pu) AS user_id,
       CASE WHEN pu IS NULL THEN 'new' WHEN cu IS NULL THEN 'deleted'
            WHEN ct IS NOT DISTINCT FROM pt THEN 'unchanged' ELSE 'changed' END AS change_class
FROM pairs
WHERE snap_date IS NOT NULL AND COALESCE(cc, FALSE) = FALSE AND COALESCE(pc, FALSE) = FALSE
"""


def column_change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot after the first and per tracked column: users whose value of that
    column changed since the previous snapshot (zero included)."""
    prof, dates = _profiles(spark, tables_dir)
    changed = snap.changed_columns(prof, users.KEY, users.TRACKED)
    counts = changed.groupBy("k", "column_name").agg(F.count(F.lit(1)).alias("changed_keys"))
    # Every (snapshot, column) pair: number of snapshots times 17 rows.
    grid = spark.createDataFrame(
        [(i + 1, c) for i in range(1, len(dates)) for c in users.TRACKED], "k int, column_name string"
    )
    full = grid.join(counts, ["k", "column_name"], "left").select(
        "k", "column_name", F.coalesce("changed_keys", F.lit(0)).cast("bigint").alias("changed_keys")
    )
    return _with_dates(full, spark, dates).select("snap_date", "column_name", "changed_keys")


def _column_change_sql() -> str:
    values = ", ".join(
        f"ANY_VALUE({'CAST(average_stars AS FLOAT)' if c == 'average_stars' else c}) AS {c}" for c in users.TRACKED
    )
    per_column = "\n  UNION ALL\n".join(
        f"  SELECT snap_date, '{c}' AS column_name, COUNT(*) FILTER (WHERE cur.{c} IS DISTINCT FROM prv.{c}) AS n "
        f"FROM pairs GROUP BY snap_date"
        for c in users.TRACKED
    )
    names = ", ".join(f"('{c}')" for c in users.TRACKED)
    return f"""
WITH d AS (SELECT snap_date, ROW_NUMBER() OVER (ORDER BY snap_date) AS k FROM (SELECT DISTINCT snap_date FROM user_snapshots)),
s AS (SELECT DISTINCT * FROM user_snapshots WHERE user_id IS NOT NULL),
p AS (SELECT d.k, s.snap_date, s.user_id, COUNT(*) > 1 AS conflict, {values}
      FROM s JOIN d USING (snap_date) GROUP BY d.k, s.snap_date, s.user_id),
pairs AS (
  SELECT cur.snap_date, cur, prv FROM p cur JOIN p prv ON prv.k = cur.k - 1 AND prv.user_id = cur.user_id
  WHERE NOT cur.conflict AND NOT prv.conflict
),
counts AS (
{per_column}
),
grid AS (SELECT d.snap_date, c.column_name FROM d, (VALUES {names}) c(column_name) WHERE d.k > 1)
SELECT grid.snap_date, grid.column_name, COALESCE(counts.n, 0) AS changed_keys
FROM grid LEFT JOIN counts USING (snap_date, column_name)
"""


# Per snapshot and tracked column: keys in both adjacent snapshots whose value differs.
COLUMN_CHANGE_FREQUENCY_SQL = _column_change_sql()


def churn_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who left the snapshots and came back, with the snapshots they missed."""
    s = Tables(spark, tables_dir).user_snapshots
    dates = users.snapshot_dates(s)
    idx = F.broadcast(snap.date_index(spark, dates))
    presence = s.where(F.col("user_id").isNotNull()).select("snap_date", "user_id").distinct().join(idx, "snap_date")
    gaps = snap.absences(presence.select("user_id", "k"), "user_id")
    before = idx.select(F.col("k").alias("k_before"), F.to_date("snap_date", "yyyyMMdd").alias("last_seen"))
    after = idx.select(F.col("k").alias("k_after"), F.to_date("snap_date", "yyyyMMdd").alias("returned"))
    return gaps.join(F.broadcast(before), "k_before").join(F.broadcast(after), "k_after").select(
        "user_id", "last_seen", "returned", "missed"
    )


CHURN_RETURNS_SQL = """
WITH d AS (SELECT snap_date, ROW_NUMBER() OVER (ORDER BY snap_date) AS k FROM (SELECT DISTINCT snap_date FROM user_snapshots)),
p AS (SELECT DISTINCT user_id, k FROM user_snapshots JOIN d USING (snap_date) WHERE user_id IS NOT NULL),
n AS (SELECT user_id, k, LEAD(k) OVER (PARTITION BY user_id ORDER BY k) AS nk FROM p)
SELECT user_id, STRPTIME(a.snap_date, '%Y%m%d')::DATE AS last_seen, STRPTIME(b.snap_date, '%Y%m%d')::DATE AS returned,
       CAST(nk - n.k - 1 AS INTEGER) AS missed
FROM n JOIN d a ON a.k = n.k JOIN d b ON b.k = n.nk WHERE nk > n.k + 1
"""


def snapshot_volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot size from month to month and keys vanished since the previous one,
    so a partial or empty extract is noticed before it closes many versions."""
    s = Tables(spark, tables_dir).user_snapshots
    dates = users.snapshot_dates(s)
    idx = F.broadcast(snap.date_index(spark, dates))
    presence = s.where(F.col("user_id").isNotNull()).select("snap_date", "user_id").distinct().join(idx, "snap_date")
    w = Window.partitionBy("user_id").orderBy("k")
    marked = presence.select("k", F.lead("k").over(w).alias("next_k"))
    per_k = marked.groupBy("k").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("next_k").isNull() | (F.col("next_k") > F.col("k") + 1), 1)).alias("leaving"),
    )
    # At most one row per snapshot date from here on.
    ordered = Window.orderBy("k")
    trend = per_k.join(idx, "k", "right").select(
        "k", "snap_date",
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce("leaving", F.lit(0)).cast("bigint").alias("leaving"),
    )
    return trend.select(
        "snap_date",
        "distinct_keys",
        F.lag("distinct_keys").over(ordered).alias("previous_keys"),
        (F.col("distinct_keys") / F.lag("distinct_keys").over(ordered)).cast("double").alias("ratio"),
        F.lag("leaving").over(ordered).alias("vanished"),
    )


SNAPSHOT_VOLUME_TREND_SQL = """
WITH d AS (SELECT DISTINCT snap_date FROM user_snapshots),
c AS (SELECT d.snap_date, COUNT(DISTINCT s.user_id) AS n FROM d LEFT JOIN user_snapshots s USING (snap_date) GROUP BY ALL),
l AS (SELECT snap_date, n, LAG(n) OVER (ORDER BY snap_date) AS pn, LAG(snap_date) OVER (ORDER BY snap_date) AS pd FROM c)
SELECT snap_date, n AS distinct_keys, pn AS previous_keys, n::DOUBLE / pn AS ratio,
       CASE WHEN pd IS NULL THEN NULL ELSE (
         SELECT COUNT(DISTINCT a.user_id) FROM user_snapshots a
         WHERE a.snap_date = l.pd AND a.user_id IS NOT NULL
           AND a.user_id NOT IN (SELECT b.user_id FROM user_snapshots b WHERE b.snap_date = l.snap_date AND b.user_id IS NOT NULL)
       ) END AS vanished
FROM l
"""
