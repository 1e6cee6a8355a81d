"""Named queries over the review facts that join to the user dimension.

Reviews are delivered more than once; every query first keeps one row per
review, its earliest arrival. One user writes a tenth of all reviews and
business popularity is heavy-tailed, so per-user work is pre-aggregated or
keyed by (user, day), and per-user joins split off hot users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimtrail import users
from dimtrail.functions.dates import month_start
from dimtrail.operators import facts as fx
from dimtrail.operators.skew import hot_keys, split_join
from dimtrail.sources.tables import Tables

REVIEW_COLUMNS = (
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "review_ts", "ingested_at",
)


def _reviews(spark, tables_dir, columns=REVIEW_COLUMNS) -> DataFrame:
    return fx.first_arrival(Tables(spark, tables_dir).user_reviews, "review_id", "ingested_at", columns)


def reviews_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review: the first arrival, text byte for byte."""
    return _reviews(spark, tables_dir)


# Deduplicated reviews (first arrival of each review_id), shared by the SQL below.
_DEDUP = """
WITH r AS (
  SELECT * FROM user_reviews
  QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY ingested_at) = 1
)
"""

REVIEWS_DEDUP_SQL = _DEDUP + "SELECT * FROM r"


def reviews_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews received more than a week after they were written, with whole days of delay."""
    r = _reviews(spark, tables_dir, ("review_id", "user_id", "review_ts", "ingested_at"))
    secs = F.timestamp_diff("SECOND", F.col("review_ts"), F.col("ingested_at"))
    return r.where(F.expr("ingested_at > review_ts + INTERVAL 7 DAYS")).select(
        "review_id", "user_id", "review_ts", "ingested_at", F.floor(secs / 86_400).cast("int").alias("delay_days")
    )


REVIEWS_LATE_ARRIVALS_SQL = _DEDUP + """
SELECT review_id, user_id, review_ts, ingested_at,
       CAST(FLOOR(date_diff('second', review_ts, ingested_at) / 86400) AS INTEGER) AS delay_days
FROM r WHERE ingested_at > review_ts + INTERVAL 7 DAY
"""


def reviews_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose user is in neither the history nor any snapshot."""
    t = Tables(spark, tables_dir)
    r = _reviews(spark, tables_dir, ("review_id", "user_id"))
    known = (
        t.user_history.select("user_id").unionByName(t.user_snapshots.select("user_id"))
        .where(F.col("user_id").isNotNull()).distinct().withColumn("__known", F.lit(True))
    )
    hot = hot_keys(t.user_reviews, "user_id")
    return split_join(r, known, "user_id", "left", hot=hot).where(F.col("__known").isNull()).select("review_id", "user_id")


REVIEWS_ORPHANS_SQL = _DEDUP + """
SELECT review_id, user_id FROM r
WHERE user_id NOT IN (SELECT user_id FROM user_history WHERE user_id IS NOT NULL)
  AND user_id NOT IN (SELECT user_id FROM user_snapshots WHERE user_id IS NOT NULL)
"""

_PIT_PAYLOAD = ("name", "elite", "review_count", "average_stars")


def _point_in_time(spark, tables_dir, columns) -> DataFrame:
    t = Tables(spark, tables_dir)
    r = _reviews(spark, tables_dir, columns).withColumn("__day", F.to_date("review_ts"))
    # Distinct (user, day) pairs straight from the raw feed: a hash aggregate
    # combined map-side, with no second de-duplication of the reviews. A pair
    # only a discarded copy has is an extra lookup that nothing joins to.
    raw = t.user_reviews
    pairs = raw.select("user_id", F.to_date("review_ts").alias("__day")).distinct()
    picked = fx.version_per_day(pairs, t.user_history, users.SPEC, "__day", _PIT_PAYLOAD)
    return r.join(picked, ["user_id", "__day"], "left")


def reviews_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review with the user's version valid on the day it was written."""
    j = _point_in_time(spark, tables_dir, ("review_id", "user_id", "review_ts", "stars"))
    v = F.col("__v")
    return j.select(
        "review_id", "user_id", "review_ts", "stars",
        v["eff_dt"].alias("version_eff_dt"), v["name"].alias("name"), v["elite"].alias("elite"),
        v["review_count"].alias("review_count"), v["average_stars"].alias("average_stars"),
    )


# Per review: the version valid on its day, latest end then latest start; identical
# rows once; a tie between different rows leaves the match NULL.
_PIT = _DEDUP + """
, h AS (SELECT DISTINCT * FROM user_history WHERE user_id IS NOT NULL AND exp_dt IS NOT NULL),
m AS (
  SELECT r.review_id, h.*, RANK() OVER (PARTITION BY r.review_id ORDER BY h.exp_dt DESC, h.eff_dt DESC) AS rk
  FROM r JOIN h ON h.user_id = r.user_id AND CAST(r.review_ts AS DATE) BETWEEN h.eff_dt AND h.exp_dt
),
top AS (SELECT review_id, ANY_VALUE(m) AS v, COUNT(*) AS n FROM m WHERE rk = 1 GROUP BY review_id),
pit AS (
  SELECT r.*, CASE WHEN top.n = 1 THEN top.v.eff_dt END AS version_eff_dt,
         CASE WHEN top.n = 1 THEN top.v.name END AS name,
         CASE WHEN top.n = 1 THEN top.v.elite END AS elite,
         CASE WHEN top.n = 1 THEN top.v.review_count END AS review_count,
         CASE WHEN top.n = 1 THEN top.v.average_stars END AS average_stars,
         top.n = 1 AS matched
  FROM r LEFT JOIN top USING (review_id)
)
"""

REVIEWS_POINT_IN_TIME_SQL = _PIT + """
SELECT review_id, user_id, review_ts, stars, version_eff_dt, name, elite, review_count, average_stars FROM pit
"""


def reviews_monthly_by_elite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly review volume and mean rating by whether the writer was elite when writing."""
    j = _point_in_time(spark, tables_dir, ("review_id", "user_id", "review_ts", "stars"))
    elite = F.trim(F.col("__v")["elite"])
    status = (
        F.when(F.col("__v").isNull(), F.lit("unknown"))
        .when(elite.isNull() | (elite == "") | (elite == "None"), F.lit("not_elite"))
        .otherwise(F.lit("elite"))
    )
    return (
        j.select(month_start("review_ts").alias("month"), status.alias("elite_status"), "stars")
        .groupBy("month", "elite_status")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.col("stars").cast("double")).alias("avg_stars"))
    )


REVIEWS_MONTHLY_BY_ELITE_SQL = _PIT + """
SELECT DATE_TRUNC('month', review_ts)::DATE AS month,
       CASE WHEN matched IS NOT TRUE THEN 'unknown'
            WHEN TRIM(elite) IS NULL OR TRIM(elite) = '' OR TRIM(elite) = 'None' THEN 'not_elite'
            ELSE 'elite' END AS elite_status,
       COUNT(*) AS reviews, AVG(stars::DOUBLE) AS avg_stars
FROM pit GROUP BY ALL
"""


def reviews_per_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews written during each version of each user (zero included).

    Reviews are first counted per (user, day) -- a map-side combined aggregate
    that reduces even the busiest user to one row per day -- and only those
    counts meet the versions in the range join.
    """
    t = Tables(spark, tables_dir)
    r = _reviews(spark, tables_dir, ("review_id", "user_id", "review_ts"))
    per_day = r.groupBy("user_id", F.to_date("review_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    versions = (
        t.user_history.where(F.col("user_id").isNotNull() & F.col("exp_dt").isNotNull())
        .select("user_id", "eff_dt", "exp_dt").distinct()
    )
    cond = (
        (F.col("v.user_id") == F.col("d.user_id"))
        & (F.col("d.day") >= F.col("v.eff_dt")) & (F.col("d.day") <= F.col("v.exp_dt"))
    )
    return (
        versions.alias("v").join(per_day.alias("d"), cond, "left")
        .groupBy("v.user_id", "v.eff_dt", "v.exp_dt")
        .agg(F.coalesce(F.sum("d.n"), F.lit(0)).cast("bigint").alias("reviews"))
        .select("user_id", "eff_dt", "exp_dt", "reviews")
    )


REVIEWS_PER_VERSION_SQL = _DEDUP + """
SELECT v.user_id, v.eff_dt, v.exp_dt, COUNT(r.review_id) AS reviews
FROM (SELECT DISTINCT user_id, eff_dt, exp_dt FROM user_history WHERE user_id IS NOT NULL AND exp_dt IS NOT NULL) v
LEFT JOIN r ON r.user_id = v.user_id AND CAST(r.review_ts AS DATE) BETWEEN v.eff_dt AND v.exp_dt
GROUP BY ALL
"""


def reviews_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active reviewers and reviews per month."""
    r = _reviews(spark, tables_dir, ("review_id", "user_id", "review_ts"))
    return r.groupBy(month_start("review_ts").alias("month")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("reviews")
    )


REVIEWS_MONTHLY_ACTIVE_USERS_SQL = _DEDUP + """
SELECT DATE_TRUNC('month', review_ts)::DATE AS month, COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS reviews
FROM r GROUP BY ALL
"""


def reviews_enrich_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review with its writer's current name, elite status and review count."""
    t = Tables(spark, tables_dir)
    r = _reviews(spark, tables_dir, ("review_id", "user_id", "stars"))
    # Hot writers are found on the raw feed: its row count comes from file
    # footers and its per-user count needs no de-duplication first.
    hot = hot_keys(t.user_reviews, "user_id")
    j = fx.attach_current(r, t.user_history, users.SPEC, ("name", "elite", "review_count"), hot=hot)
    v = F.col("__v")
    return j.select(
        "review_id", "user_id", "stars", v["name"].alias("name"), v["elite"].alias("elite"),
        v["review_count"].alias("current_review_count"),
    )


# Current row per user: open rows, latest start; different rows tied there give NULL.
_CURRENT = """
, c0 AS (SELECT DISTINCT * FROM user_history WHERE exp_dt = DATE '2099-12-31' AND user_id IS NOT NULL),
c1 AS (SELECT *, RANK() OVER (PARTITION BY user_id ORDER BY eff_dt DESC) AS rk FROM c0),
cur AS (SELECT user_id, ANY_VALUE(c1) AS v, COUNT(*) AS n FROM c1 WHERE rk = 1 GROUP BY user_id)
"""

REVIEWS_ENRICH_CURRENT_SQL = _DEDUP + _CURRENT + """
SELECT r.review_id, r.user_id, r.stars,
       CASE WHEN n = 1 THEN v.name END AS name, CASE WHEN n = 1 THEN v.elite END AS elite,
       CASE WHEN n = 1 THEN v.review_count END AS current_review_count
FROM r LEFT JOIN cur USING (user_id)
"""


def top_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with the most reviews: every user whose rank (1 + users with strictly
    more reviews) is at most 10, ties included.

    Ranks come from the histogram of per-user counts: only its ten largest values
    can hold a rank up to 10, so no window ever spans all users.
    """
    r = _reviews(spark, tables_dir, ("review_id", "user_id"))
    counts = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"))
    top_values = (
        counts.groupBy("reviews").agg(F.count(F.lit(1)).alias("users"))
        .orderBy(F.desc("reviews")).limit(10)
    )
    w = Window.orderBy(F.desc("reviews")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.select(
        "reviews", (F.coalesce(F.sum("users").over(w), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= 10)
    # At most ten (count, rank) rows: a broadcast of proven size.
    return counts.join(F.broadcast(ranked), "reviews").select("user_id", "reviews", "rank")


TOP_REVIEWERS_SQL = _DEDUP + """
SELECT user_id, reviews, rk AS rank FROM (
  SELECT user_id, COUNT(*) AS reviews, CAST(RANK() OVER (ORDER BY COUNT(*) DESC) AS INTEGER) AS rk
  FROM r GROUP BY user_id
) WHERE rk <= 10
"""


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: reviews, distinct reviewers, mean rating, first and last review day."""
    r = _reviews(spark, tables_dir, ("review_id", "user_id", "business_id", "stars", "review_ts"))
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.avg(F.col("stars").cast("double")).alias("avg_stars"),
        F.min(F.to_date("review_ts")).alias("first_review"),
        F.max(F.to_date("review_ts")).alias("last_review"),
    )


BUSINESS_REVIEW_STATS_SQL = _DEDUP + """
SELECT business_id, COUNT(*) AS reviews, COUNT(DISTINCT user_id) AS distinct_users,
       AVG(stars::DOUBLE) AS avg_stars, MIN(review_ts)::DATE AS first_review, MAX(review_ts)::DATE AS last_review
FROM r GROUP BY business_id
"""


def approx_monthly_active_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reviewers per month (HyperLogLog++, about 1 % error),
    over the raw feed: copies of a review do not change the set of reviewers."""
    r = Tables(spark, tables_dir).user_reviews
    return r.groupBy(month_start("review_ts").alias("month")).agg(
        F.approx_count_distinct("user_id", 0.01).alias("approx_users")
    )


def approx_distinct_users_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users in each monthly snapshot (HyperLogLog++)."""
    s = Tables(spark, tables_dir).user_snapshots
    return s.groupBy("snap_date").agg(F.approx_count_distinct("user_id", 0.01).alias("approx_users"))


def approx_review_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of users' review counts per
    snapshot, over its distinct rows with a key and a count; ``n`` is exact."""
    s = Tables(spark, tables_dir).user_snapshots
    rows = s.dropDuplicates().where(F.col("user_id").isNotNull() & F.col("review_count").isNotNull())
    q = F.percentile_approx("review_count", [0.5, 0.9, 0.99], 10_000)
    return rows.groupBy("snap_date").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "snap_date", "n",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"),
    )


def reviews_version_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of writing: how many reviews would be misattributed if they were
    enriched with the writer's current values instead of the values valid when
    they were written.

    ``matched`` reviews have a version valid on their day; ``drifted`` of those
    have a current version whose name or elite differs from it (NULL-safe), and
    ``no_current`` reviews have a writer without a current version. Versions are
    resolved per (user, day) and current versions per user, so the hot writer's
    reviews only meet small per-day rows.
    """
    t = Tables(spark, tables_dir)
    r = _reviews(spark, tables_dir, ("review_id", "user_id", "review_ts")).withColumn("__day", F.to_date("review_ts"))
    pairs = t.user_reviews.select("user_id", F.to_date("review_ts").alias("__day")).distinct()
    then = fx.version_per_day(pairs, t.user_history, users.SPEC, "__day", ("name", "elite"))
    now = fx.current_version(t.user_history, users.SPEC, ("name", "elite")).withColumnRenamed("__v", "__now")
    per_day = then.join(now, "user_id", "left").select(
        "user_id", "__day",
        F.col("__v").isNotNull().alias("matched"),
        (
            F.col("__v").isNotNull() & F.col("__now").isNotNull()
            & ~(F.col("__v")["name"].eqNullSafe(F.col("__now")["name"]) & F.col("__v")["elite"].eqNullSafe(F.col("__now")["elite"]))
        ).alias("drifted"),
        F.col("__now").isNull().alias("no_current"),
    )
    return (
        r.join(per_day, ["user_id", "__day"], "left")
        .groupBy(month_start("review_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(F.when(F.col("matched"), 1)).alias("matched"),
            F.count(F.when(F.col("drifted"), 1)).alias("drifted"),
            F.count(F.when(F.col("no_current"), 1)).alias("no_current"),
        )
    )


REVIEWS_VERSION_DRIFT_SQL = _PIT + _CURRENT + """
SELECT DATE_TRUNC('month', pit.review_ts)::DATE AS month, COUNT(*) AS reviews,
       COUNT(*) FILTER (WHERE pit.matched) AS matched,
       COUNT(*) FILTER (WHERE pit.matched AND cur.n = 1 AND (
           pit.name IS DISTINCT FROM cur.v.name OR pit.elite IS DISTINCT FROM cur.v.elite)) AS drifted,
       COUNT(*) FILTER (WHERE cur.user_id IS NULL OR cur.n <> 1) AS no_current
FROM pit LEFT JOIN cur USING (user_id)
GROUP BY ALL
"""


def business_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business's review count and average rating as versions by month end.

    The count grows in each month with a review, and only then can the average move, so
    these months' running totals are the versions that monthly merges would open.
    """
    r = _reviews(spark, tables_dir, ("review_id", "business_id", "stars", "review_ts", "ingested_at"))
    months = (
        r.where("business_id IS NOT NULL AND review_ts IS NOT NULL")
        .groupBy("business_id", F.last_day("review_ts").alias("eff_dt"))
        .agg(F.count("*").alias("reviews"), F.count("stars").alias("rated"), F.sum("stars").alias("stars"))
    )
    by_business = Window.partitionBy("business_id").orderBy("eff_dt")
    so_far = by_business.rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "business_id",
        F.sum("reviews").over(so_far).alias("reviews"),
        F.try_divide(F.sum("stars").over(so_far), F.sum("rated").over(so_far)).alias("avg_stars"),
        "eff_dt",
        F.coalesce(F.date_sub(F.lead("eff_dt").over(by_business), 1), F.lit(users.SPEC.open_end)).alias("exp_dt"),
    )


BUSINESS_RATING_HISTORY_SQL = _DEDUP + """,
d AS (SELECT DISTINCT business_id, LAST_DAY(review_ts::DATE) AS eff_dt FROM r
      WHERE business_id IS NOT NULL AND review_ts IS NOT NULL)
SELECT d.business_id, COUNT(*) AS reviews, AVG(r.stars) AS avg_stars, d.eff_dt,
       COALESCE(LEAD(d.eff_dt) OVER (PARTITION BY d.business_id ORDER BY d.eff_dt) - 1, DATE '2099-12-31') AS exp_dt
FROM d JOIN r ON r.business_id = d.business_id AND r.review_ts::DATE <= d.eff_dt
GROUP BY d.business_id, d.eff_dt
"""
