"""Comparing successive full snapshots of a keyed table, without any history.

Snapshot dates are numbered 1..n. Each key's presence becomes one profile row
per (date, key) -- map-side combined, so repeated rows collapse before they
move -- and a window over the key's own rows, ordered by date number, finds
its previous and next appearance. A key's rows number at most n, so the windows
stay small whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_index(spark, dates: Sequence[str], date_col: str = "snap_date") -> DataFrame:
    """(date, k) for the sorted snapshot dates; one row per snapshot."""
    return spark.createDataFrame([(d, i + 1) for i, d in enumerate(sorted(dates))], f"{date_col} string, k int")


def profiles(snapshots: DataFrame, key: str, dates: Sequence[str], compare: Sequence[Column], identity: Sequence[str],
             date_col: str = "snap_date") -> DataFrame:
    """One row per (date number ``k``, non-NULL key): ``t`` the compared values,
    ``conflict`` when the key sits on two or more distinct rows that date."""
    idx = date_index(snapshots.sparkSession, dates, date_col)
    row = F.struct(*[F.col(c) for c in identity])
    keyed = snapshots.where(F.col(key).isNotNull()).select(
        date_col, key, row.alias("__row"), F.struct(*compare).alias("__t")
    )
    prof = keyed.groupBy(date_col, key).agg(
        F.min("__row").alias("__lo"), F.max("__row").alias("__hi"), F.min("__t").alias("t")
    )
    # One row per snapshot date: a broadcast of proven size.
    return prof.join(F.broadcast(idx), date_col).select(
        "k", key, "t", (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("conflict")
    )


def with_neighbours(prof: DataFrame, key: str) -> DataFrame:
    """Each profile row with the key's previous and next appearance (k, t, conflict)."""
    w = Window.partitionBy(key).orderBy("k")
    return prof.select(
        "*",
        F.lag("k").over(w).alias("prev_k"),
        F.lag("t").over(w).alias("prev_t"),
        F.lag("conflict").over(w).alias("prev_conflict"),
        F.lead("k").over(w).alias("next_k"),
        F.lead("conflict").over(w).alias("next_conflict"),
    )


def adjacent_classes(prof: DataFrame, key: str, last_k: int) -> DataFrame:
    """(k, key, change_class) for every snapshot after the first: ``new``,
    ``changed``, ``unchanged`` (against snapshot k-1) or ``deleted`` (present in
    k-1, absent in k). Keys conflicting in either snapshot are left out."""
    n = with_neighbours(prof, key)
    adjacent = F.coalesce(F.col("prev_k") == F.col("k") - 1, F.lit(False))
    prev_conflict = F.coalesce(F.col("prev_conflict"), F.lit(False))
    present = n.where((F.col("k") > 1) & ~F.col("conflict") & ~(adjacent & prev_conflict)).select(
        "k",
        key,
        F.when(~adjacent, F.lit("new"))
        .when(F.col("t").eqNullSafe(F.col("prev_t")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
        .alias("change_class"),
    )
    gone = n.where(
        ~F.col("conflict") & (F.col("k") < last_k) & (F.col("next_k").isNull() | (F.col("next_k") > F.col("k") + 1))
    ).select((F.col("k") + 1).alias("k"), key, F.lit("deleted").alias("change_class"))
    return present.unionByName(gone)


def changed_columns(prof: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(k, key, column) for each compared column that differs from snapshot k-1,
    for keys present and conflict-free in both."""
    n = with_neighbours(prof, key)
    both = n.where(
        (F.col("prev_k") == F.col("k") - 1) & ~F.col("conflict") & ~F.col("prev_conflict")
    )
    diff = F.array_compact(
        F.array(*[F.when(~F.col("t")[c].eqNullSafe(F.col("prev_t")[c]), F.lit(c)) for c in columns])
    )
    return both.select("k", key, F.explode(diff).alias("column_name"))


def absences(presence: DataFrame, key: str) -> DataFrame:
    """Maximal runs of snapshots in which a key is absent, with presence before and
    after: (key, k_before, k_after, missed)."""
    w = Window.partitionBy(key).orderBy("k")
    n = presence.select(key, "k", F.lead("k").over(w).alias("next_k"))
    return n.where(F.col("next_k") > F.col("k") + 1).select(
        key, F.col("k").alias("k_before"), F.col("next_k").alias("k_after"),
        (F.col("next_k") - F.col("k") - 1).cast("int").alias("missed"),
    )


def column_profile(rows: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per value of ``by`` and column: rows, NULLs, blank texts, exact distinct values, and
    range and mean of numbers.

    Rows are counted per value first, on the map side too, so a value that most rows share
    costs no more than a rare one, and all columns share one shuffle.
    """
    types = dict(rows.dtypes)

    def value(c: str) -> Column:
        is_text = types[c] == "string"
        text = F.col(c) if is_text else F.lit(None).cast("string")
        number = F.lit(None).cast("double") if is_text else F.col(c).cast("double")
        return F.struct(F.lit(c).alias("column_name"), text.alias("text"), number.alias("number"))

    values = rows.select(by, F.explode(F.array(*[value(c) for c in columns])).alias("v")).select(by, "v.*")
    counted = values.groupBy(by, "column_name", "text", "number").agg(F.count("*").alias("n"))
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return counted.groupBy(by, "column_name").agg(
        F.sum("n").alias("row_count"),
        rows_where(~known).alias("nulls"),
        rows_where(F.trim("text") == "").alias("blanks"),
        F.count(F.when(known, 1)).alias("distinct_values"),
        F.min("number").alias("minimum"),
        F.max("number").alias("maximum"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(F.col("number").isNotNull(), F.col("n")))).alias("mean"),
    )
