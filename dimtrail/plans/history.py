"""Named queries that read the published user history alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dimtrail import users
from dimtrail.operators import history as hist
from dimtrail.sources.catalog import planned, publish_table, table_name
from dimtrail.sources.store import scratch_root, write_orc
from dimtrail.sources.tables import Tables

AS_OF_DAY = dt.date(2018, 4, 15)
MONTH_ENDS = [
    dt.date(2018, 1, 31),
    dt.date(2018, 2, 28),
    dt.date(2018, 3, 31),
    dt.date(2018, 4, 30),
    dt.date(2018, 5, 31),
    dt.date(2018, 6, 30),
]
DIFF_FROM, DIFF_TO = dt.date(2018, 2, 28), dt.date(2018, 5, 31)


def _history(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).user_history


def history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time travel: the dimension as valid on 2018-04-15."""
    return hist.as_of(_history(spark, tables_dir), AS_OF_DAY, users.SPEC)


HISTORY_AS_OF_SQL = """
SELECT DISTINCT * FROM user_history WHERE eff_dt <= DATE '2018-04-15' AND exp_dt >= DATE '2018-04-15'
"""


def history_as_of_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid users and rows at each month end of the first half of 2018, one job."""
    return hist.as_of_counts(_history(spark, tables_dir), MONTH_ENDS, users.SPEC)


HISTORY_AS_OF_SERIES_SQL = """
WITH d(as_of) AS (VALUES (DATE '2018-01-31'), (DATE '2018-02-28'), (DATE '2018-03-31'),
                          (DATE '2018-04-30'), (DATE '2018-05-31'), (DATE '2018-06-30')),
h AS (SELECT DISTINCT * FROM user_history WHERE user_id IS NOT NULL)
SELECT d.as_of, COUNT(DISTINCT h.user_id) AS valid_users, COUNT(h.user_id) AS valid_rows
FROM d LEFT JOIN h ON h.eff_dt <= d.as_of AND h.exp_dt >= d.as_of
GROUP BY d.as_of
"""


def history_diff_between_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users added, removed or changed in tracked values between 2018-02-28 and
    2018-05-31, read from the history alone."""
    return hist.diff_between(_history(spark, tables_dir), DIFF_FROM, DIFF_TO, users.SPEC)


HISTORY_DIFF_BETWEEN_DATES_SQL = """
WITH h AS (SELECT DISTINCT * FROM user_history WHERE user_id IS NOT NULL),
pick AS (
  SELECT d, user_id, tr, rk, COUNT(DISTINCT hrow) OVER (PARTITION BY d, user_id, rk) AS ties
  FROM (
    SELECT d, user_id,
           ROW(review_count, useful, funny, cool, fans, average_stars, compliment_hot, compliment_more,
               compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain,
               compliment_cool, compliment_funny, compliment_writer, compliment_photos) AS tr,
           h AS hrow,
           RANK() OVER (PARTITION BY d, user_id ORDER BY exp_dt DESC, eff_dt DESC) AS rk
    FROM h, (VALUES (DATE '2018-02-28'), (DATE '2018-05-31')) v(d)
    WHERE eff_dt <= d AND exp_dt >= d
  ) WHERE rk = 1
),
a AS (SELECT DISTINCT user_id, FIRST(tr) AS tr, MAX(ties) AS ties FROM pick WHERE d = DATE '2018-02-28' GROUP BY user_id),
b AS (SELECT DISTINCT user_id, FIRST(tr) AS tr, MAX(ties) AS ties FROM pick WHERE d = DATE '2018-05-31' GROUP BY user_id)
SELECT user_id,
       CASE WHEN a.user_id IS NULL THEN 'added'
            WHEN b.user_id IS NULL THEN 'removed'
            WHEN a.ties > 1 OR b.ties > 1 THEN 'ambiguous'
            ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b USING (user_id)
WHERE a.user_id IS NULL OR b.user_id IS NULL OR a.ties > 1 OR b.ties > 1 OR a.tr IS DISTINCT FROM b.tr
"""


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a user had no valid version between their first and last."""
    return hist.gaps(_history(spark, tables_dir), users.SPEC)


HISTORY_GAPS_SQL = """
WITH iv AS (SELECT DISTINCT user_id, eff_dt, exp_dt FROM user_history
            WHERE user_id IS NOT NULL AND eff_dt <= exp_dt),
r AS (SELECT *, MAX(exp_dt) OVER (PARTITION BY user_id ORDER BY eff_dt, exp_dt
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM iv)
SELECT user_id, reach + 1 AS gap_start, eff_dt - 1 AS gap_end FROM r WHERE eff_dt > reach + 1
"""


def history_integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history version that breaks an invariant, with the rule it breaks."""
    return hist.integrity_violations(_history(spark, tables_dir), users.SPEC)


HISTORY_INTEGRITY_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_history)
SELECT DISTINCT user_id, eff_dt, exp_dt, rule FROM (
  SELECT user_id, eff_dt, exp_dt, 'null_key' AS rule FROM user_history WHERE user_id IS NULL
  UNION ALL SELECT user_id, eff_dt, exp_dt, 'null_exp' FROM user_history WHERE exp_dt IS NULL
  UNION ALL SELECT user_id, eff_dt, exp_dt, 'eff_after_exp' FROM user_history WHERE eff_dt > exp_dt
  UNION ALL SELECT user_id, eff_dt, exp_dt, 'repeated_row'
    FROM (SELECT *, COUNT(*) AS n FROM user_history GROUP BY ALL) WHERE n > 1
  UNION ALL SELECT user_id, eff_dt, exp_dt, 'multiple_current' FROM d
    WHERE exp_dt = DATE '2099-12-31' AND user_id IN (
      SELECT user_id FROM d WHERE exp_dt = DATE '2099-12-31' AND user_id IS NOT NULL
      GROUP BY user_id HAVING COUNT(*) >= 2)
  UNION ALL SELECT x.user_id, x.eff_dt, x.exp_dt, 'overlap' FROM d x JOIN d y
    ON x.user_id = y.user_id AND x.eff_dt <= y.exp_dt AND y.eff_dt <= x.exp_dt
       AND x.eff_dt <= x.exp_dt AND y.eff_dt <= y.exp_dt AND x IS DISTINCT FROM y
)
"""


def history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history without repeated rows and without closed copies that overlap a
    later-ending version with the same start and tracked values."""
    return hist.repair(_history(spark, tables_dir), users.SPEC)


HISTORY_REPAIR_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_history)
SELECT * FROM d x WHERE NOT EXISTS (
  SELECT 1 FROM d y WHERE y.user_id = x.user_id AND y.eff_dt = x.eff_dt AND y.exp_dt > x.exp_dt
    AND ROW(y.review_count, y.useful, y.funny, y.cool, y.fans, y.average_stars, y.compliment_hot,
            y.compliment_more, y.compliment_profile, y.compliment_cute, y.compliment_list,
            y.compliment_note, y.compliment_plain, y.compliment_cool, y.compliment_funny,
            y.compliment_writer, y.compliment_photos)
        IS NOT DISTINCT FROM
        ROW(x.review_count, x.useful, x.funny, x.cool, x.fans, x.average_stars, x.compliment_hot,
            x.compliment_more, x.compliment_profile, x.compliment_cute, x.compliment_list,
            x.compliment_note, x.compliment_plain, x.compliment_cool, x.compliment_funny,
            x.compliment_writer, x.compliment_photos))
"""


def history_version_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every user numbered in time order, with the current one flagged."""
    return hist.version_numbers(_history(spark, tables_dir), users.SPEC)


# Versions numbered by start, then end (NULL last), ties broken by the other
# columns in stored order with NULLs first, as the query does.
HISTORY_VERSION_NUMBERS_SQL = """
SELECT user_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY eff_dt ASC NULLS LAST, exp_dt ASC NULLS LAST, """ + ", ".join(
    f"{c} ASC NULLS FIRST" for c in users.HISTORY_COLUMNS if c not in ("user_id", "eff_dt", "exp_dt")
) + """) AS INTEGER) AS version_no,
       eff_dt, exp_dt, exp_dt = DATE '2099-12-31' AS is_current
FROM (SELECT DISTINCT * FROM user_history WHERE user_id IS NOT NULL)
"""


def user_version_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: number of versions, first start, last end, and whether one is open."""
    return hist.key_stats(_history(spark, tables_dir), users.SPEC)


USER_VERSION_STATS_SQL = """
SELECT user_id, COUNT(*) AS versions, MIN(eff_dt) AS first_eff_dt, MAX(exp_dt) AS last_exp_dt,
       COALESCE(BOOL_OR(exp_dt = DATE '2099-12-31'), FALSE) AS has_current
FROM (SELECT DISTINCT * FROM user_history WHERE user_id IS NOT NULL) GROUP BY user_id
"""


def history_orc_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history as Snappy-compressed ORC into a fresh directory and read it back."""
    h = _history(spark, tables_dir)
    path = scratch_root(spark, "user_hist_orc")
    write_orc(h, path)
    return spark.read.schema(h.schema).orc(path)


HISTORY_ORC_ROUNDTRIP_SQL = "SELECT * FROM user_history"


def history_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history in a catalog table whose columns are declared in another
    order, matching by name, and read it back in the history's order."""
    h = _history(spark, tables_dir)
    name = table_name("user_hist")
    reordered = list(reversed(h.schema.fields))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in reordered)
    root = scratch_root(spark, "user_hist_table")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING orc LOCATION '{root}/initial'")
    publish_table(spark, name, h, root)
    rows = planned(spark.table(name).select(*h.columns))
    spark.sql(f"DROP TABLE {name}")  # external: the files stay
    return rows


HISTORY_TABLE_ROUNDTRIP_SQL = "SELECT * FROM user_history"


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history re-expressed under the shorter tracked list (without
    compliment_note and compliment_plain): adjacent versions whose remaining
    tracked values are equal fold into one."""
    return hist.compact(_history(spark, tables_dir), users.SPEC.with_tracked(users.TRACKED_SHORT))


# Islands of adjacent versions with equal tracked values (15-column list), one
# version per island with the first version's attributes and the last one's end.
HISTORY_COMPACTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_history),
k AS (SELECT * FROM d WHERE user_id IS NOT NULL AND exp_dt IS NOT NULL),
m AS (
  SELECT *, LAG(exp_dt) OVER w AS prev_exp,
         LAG(ROW(""" + ", ".join(users.TRACKED_SHORT) + """)) OVER w AS prev_t,
         ROW(""" + ", ".join(users.TRACKED_SHORT) + """) AS t
  FROM k WINDOW w AS (PARTITION BY user_id ORDER BY eff_dt, exp_dt, """ + ", ".join(
    f"{c} NULLS FIRST" for c in users.HISTORY_COLUMNS if c not in ("user_id", "eff_dt", "exp_dt")
) + """)
),
g AS (
  SELECT *, SUM(CASE WHEN prev_exp + 1 = eff_dt AND t IS NOT DISTINCT FROM prev_t THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY eff_dt, exp_dt, """ + ", ".join(
    f"{c} NULLS FIRST" for c in users.HISTORY_COLUMNS if c not in ("user_id", "eff_dt", "exp_dt")
) + """ ROWS UNBOUNDED PRECEDING) AS run
  FROM m
),
r AS (SELECT user_id, run, MIN(eff_dt) AS first_eff, MAX(exp_dt) AS last_exp FROM g GROUP BY user_id, run)
SELECT * EXCLUDE (rn) FROM (
  SELECT g.* EXCLUDE (prev_exp, prev_t, t, run) REPLACE (r.last_exp AS exp_dt),
         ROW_NUMBER() OVER (PARTITION BY g.user_id, g.run ORDER BY g.exp_dt, """ + ", ".join(
    f"g.{c} NULLS FIRST" for c in users.HISTORY_COLUMNS if c not in ("user_id", "eff_dt", "exp_dt")
) + """) AS rn
  FROM g JOIN r ON g.user_id = r.user_id AND g.run = r.run AND g.eff_dt = r.first_eff
) WHERE rn = 1
UNION ALL
SELECT * FROM d WHERE user_id IS NULL OR exp_dt IS NULL
"""
