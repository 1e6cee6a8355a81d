"""Validation of snapshot keys before they may be merged into a history.

A full snapshot may be merged only when every row has a key and no key sits on
two different rows. Exact repeats are harmless: they collapse to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY = "null_key"
CONFLICTING_KEY = "conflicting_key"


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def key_report(snapshots: DataFrame, keys: Sequence[str], by: Sequence[str] = ("snap_date",)) -> DataFrame:
    """Per snapshot (``by``): rows, distinct rows, distinct rows with a NULL key,
    keys found on two or more distinct rows, and whether the snapshot is valid.

    Three aggregation levels, each combined on the map side: identical rows, then
    keys, then snapshots. A key held by a third of all rows is reduced to one row
    per partition before it is shuffled.
    """
    cols = list(snapshots.columns)
    by = list(by)
    contents = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("__mult"))
    per_key = contents.groupBy(*by, *keys).agg(
        F.count(F.lit(1)).alias("__distinct"), F.sum("__mult").alias("__rows")
    )
    null_key = _any_null(keys)
    report = per_key.groupBy(*by).agg(
        F.sum("__rows").alias("rows"),
        F.sum("__distinct").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("__distinct"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count(F.when(~null_key & (F.col("__distinct") >= 2), 1)).alias("conflicting_keys"),
    )
    return report.select(
        *by,
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        "null_key_rows",
        "conflicting_keys",
        ((F.col("null_key_rows") == 0) & (F.col("conflicting_keys") == 0)).alias("valid"),
    )


def quarantine(snapshots: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Distinct rows that may not be merged, with a ``reason``: ``null_key`` for a
    NULL key, ``conflicting_key`` for a key on two or more distinct rows of the
    same snapshot (``by``)."""
    cols = list(snapshots.columns)
    by = list(by)
    distinct = snapshots.dropDuplicates()
    null_key = _any_null(keys)
    nulls = distinct.where(null_key).withColumn("reason", F.lit(NULL_KEY))
    keyed = distinct.where(~null_key)
    # Keys with two or more distinct rows; the aggregate combines map-side, and
    # the semi join lets adaptive execution split a hot key's partition.
    clashing = (
        keyed.groupBy(*by, *keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= 2)
        .select(*by, *keys)
    )
    clashes = keyed.join(clashing, [*by, *keys], "left_semi").withColumn("reason", F.lit(CONFLICTING_KEY))
    return nulls.unionByName(clashes).select(*cols, "reason")


def valid_snapshots(report: DataFrame, by: str = "snap_date") -> dict[str, bool]:
    """The validity flag per snapshot from :func:`key_report` (one small row per snapshot)."""
    return {r[by]: bool(r["valid"]) for r in report.select(by, "valid").collect()}
