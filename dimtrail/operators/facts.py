"""Facts against a Type 2 dimension: de-duplication and point-in-time lookups.

Facts (reviews) arrive more than once; the first arrival of each fact counts.
A fact is attached to the dimension version valid on its day. That lookup
depends only on (key, day), so versions are resolved once per distinct
(key, day) pair -- a few hundred per key at most, however many facts a key has --
and the facts then join on (key, day), which spreads even the hottest key over
many partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimtrail.operators.skew import split_join
from dimtrail.spec import DimensionSpec


def first_arrival(facts: DataFrame, key: str, arrival: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the copy with the earliest ``arrival``.

    The minimum of (arrival, row) per key picks that copy deterministically even
    if copies disagree, and combines on the map side, so a key delivered many
    times shuffles one row per partition. ``columns`` restricts the output (and
    the scan) to what the caller needs.
    """
    cols = list(columns) if columns is not None else list(facts.columns)
    others = [c for c in cols if c not in (key, arrival)]
    first = F.min(F.struct(F.col(arrival), *[F.col(c) for c in others])).alias("__first")
    return facts.groupBy(key).agg(first).select(key, *[F.col("__first")[c].alias(c) for c in [arrival, *others]]).select(*cols)


def resolved_versions(history: DataFrame, spec: DimensionSpec, payload: Sequence[str]) -> DataFrame:
    """Distinct (key, start, end) intervals with a ``__v`` struct of ``payload``; the
    struct is NULL when different rows share that interval (an ambiguous version).
    Rows with a NULL key or end are left out."""
    keys = list(spec.keys)
    cond = F.col(spec.exp_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    row = F.struct(*[F.col(c) for c in history.columns])
    grouped = history.where(cond).groupBy(*keys, spec.eff_col, spec.exp_col).agg(
        F.min(row).alias("__lo"), F.max(row).alias("__hi")
    )
    value = F.struct(*[F.col("__lo")[c].alias(c) for c in payload])
    return grouped.select(
        *keys, spec.eff_col, spec.exp_col,
        F.when(F.col("__lo").eqNullSafe(F.col("__hi")), value).alias("__v"),
    )


def version_per_day(pairs: DataFrame, history: DataFrame, spec: DimensionSpec, day: str, payload: Sequence[str]) -> DataFrame:
    """For distinct (key, ``day``) pairs: the version valid that day, chosen by the
    latest end, then the latest start, as struct ``__v`` (NULL when no version
    matches or the chosen interval is ambiguous)."""
    keys = list(spec.keys)
    v = resolved_versions(history, spec, [spec.eff_col, *payload])
    p = pairs.alias("p")
    cond = (F.col(f"p.{day}") >= F.col(f"v.{spec.eff_col}")) & (F.col(f"p.{day}") <= F.col(f"v.{spec.exp_col}"))
    for k in keys:
        cond = cond & (F.col(f"p.{k}") == F.col(f"v.{k}"))
    matched = p.join(v.alias("v"), cond, "left").select(
        *[F.col(f"p.{k}").alias(k) for k in keys],
        F.col(f"p.{day}").alias(day),
        F.struct(
            F.col(f"v.{spec.exp_col}").alias("x"), F.col(f"v.{spec.eff_col}").alias("e"), F.col("v.__v").alias("v")
        ).alias("__m"),
    )
    best = matched.groupBy(*keys, day).agg(F.max("__m").alias("__m"))
    return best.select(*keys, day, F.col("__m")["v"].alias("__v"))


def current_version(history: DataFrame, spec: DimensionSpec, payload: Sequence[str]) -> DataFrame:
    """Per key: the open version with the latest start, as struct ``__v``; NULL when
    different open rows share that start."""
    keys = list(spec.keys)
    cur = history.where(F.col(spec.exp_col) == F.lit(spec.open_end).cast("date"))
    for k in keys:
        cur = cur.where(F.col(k).isNotNull())
    v = resolved_versions(cur, spec, payload)
    best = v.groupBy(*keys).agg(F.max(F.struct(F.col(spec.eff_col).alias("e"), F.col("__v").alias("v"))).alias("__m"))
    return best.select(*keys, F.col("__m")["v"].alias("__v"))


def attach_current(facts: DataFrame, history: DataFrame, spec: DimensionSpec, payload: Sequence[str], hot=None) -> DataFrame:
    """Every fact with its key's current version (``__v``, NULL when none).

    One current row per key joins many facts; the join splits off hot keys and
    broadcasts their few current rows, so no task receives a hot key's facts.
    """
    (key,) = spec.keys
    cur = current_version(history, spec, payload)
    return split_join(facts, cur, key, "left", hot=hot)


def with_placeholders(
    history: DataFrame, facts: DataFrame, runs: Sequence[dt.date], spec: DimensionSpec, happened: str, arrived: str
) -> DataFrame:
    """The history with a version for every key that facts named before any snapshot did.

    Before each of ``runs`` but the first, a key without a version gets a placeholder, if a
    fact of it had ``happened`` and ``arrived`` by then. It starts on the day of the earliest
    such fact. The key's first real version takes its place and keeps its start. Keys that
    no snapshot has had keep theirs, marked in ``placeholder``, with NULL in all attributes.

    Which run made a placeholder follows from the facts alone, so one aggregate, combined on
    the map side, replaces a pass for every run.
    """
    (key,) = spec.keys
    days = F.array(*[F.lit(day).cast("date") for day in sorted(runs)[1:]])
    arrival = F.to_date(F.greatest(happened, arrived))
    first_run = F.array_min(F.filter(days, lambda day: day > arrival))
    named = facts.select(key, F.struct(first_run.alias("run"), F.to_date(happened).alias("day")).alias("seen"))
    waiting = named.where(F.col(key).isNotNull() & F.col("seen.run").isNotNull()).groupBy(key).agg(F.min("seen").alias("seen"))

    first_start = F.min(spec.eff_col).over(Window.partitionBy(key))
    versions = history.withColumn("__first", first_start)
    joined = versions.alias("h").join(waiting.alias("w"), key, "full_outer")
    unfilled = F.col("__first").isNull()
    fills = (F.col(spec.eff_col) == F.col("__first")) & (F.col("seen.run") <= F.col("__first"))
    changed = {
        spec.eff_col: F.when(unfilled | fills, F.col("seen.day")).otherwise(F.col(spec.eff_col)),
        spec.exp_col: F.when(unfilled, F.lit(spec.open_end).cast("date")).otherwise(F.col(spec.exp_col)),
    }
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in history.columns], unfilled.alias("placeholder"))


def restated(facts: DataFrame, day: str, old: DataFrame, new: DataFrame, spec: DimensionSpec, payload: Sequence[str]) -> DataFrame:
    """Facts whose version differs between two histories, in its start or in ``payload``,
    with the ``old_`` and ``new_`` values.

    Versions are compared once per key and day; only days that differ meet the facts.
    """
    keys = list(spec.keys)
    pairs = facts.select(*keys, day).distinct()
    before = version_per_day(pairs, old, spec, day, payload).withColumnRenamed("__v", "__old")
    after = version_per_day(pairs, new, spec, day, payload).withColumnRenamed("__v", "__new")
    differing = before.join(after, [*keys, day]).where(~F.col("__old").eqNullSafe(F.col("__new")))
    values = [F.col(f"__{side}")[c].alias(f"{side}_{c}") for side in ("old", "new") for c in (spec.eff_col, *payload)]
    return facts.join(differing, [*keys, day]).select(*[F.col(c) for c in facts.columns if c != day], *values)
