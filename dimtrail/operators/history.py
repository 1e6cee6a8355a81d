"""Reading a Type 2 history: time travel, versions, gaps, integrity and repair.

Validity ranges are inclusive at both ends. Every operator works per key with
map-side combined aggregates or windows over de-duplicated intervals, so no
operator compares all pairs of a key's versions, and repeated rows are reduced
before they are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtrail.functions.dates import parse_run_date, previous_day
from dimtrail.spec import DimensionSpec


def _date(day) -> Column:
    return F.lit(day).cast("date")


def valid_on(history: DataFrame, day, spec: DimensionSpec) -> DataFrame:
    """Rows valid on ``day`` (``eff <= day <= exp``; a NULL expiry never matches)."""
    d = _date(day)
    return history.where((F.col(spec.eff_col) <= d) & (F.col(spec.exp_col) >= d))


def as_of(history: DataFrame, day, spec: DimensionSpec) -> DataFrame:
    """The dimension as it was valid on ``day``: identical rows once."""
    return valid_on(history, day, spec).dropDuplicates()


def before_run(history: DataFrame, run_date, spec: DimensionSpec) -> DataFrame:
    """The history as it stood before the run of ``run_date``: versions that this and later
    runs opened are gone, and those that they ended are open again."""
    day = parse_run_date(run_date)
    ended = F.col(spec.exp_col) >= _date(previous_day(day))
    earlier = history.where(F.col(spec.eff_col) < _date(day))
    return earlier.withColumn(spec.exp_col, F.when(ended, _date(spec.open_end)).otherwise(F.col(spec.exp_col)))


def with_as_of_dates(history: DataFrame, days: Sequence[dt.date], spec: DimensionSpec, name: str = "as_of") -> DataFrame:
    """Tag every row with each of ``days`` it is valid on (one output row per pair).

    The dates are a literal array evaluated row by row, so reading the history as
    of many dates needs no join and no shuffle.
    """
    arr = F.array(*[_date(d) for d in days])
    hits = F.filter(arr, lambda d: (F.col(spec.eff_col) <= d) & (F.col(spec.exp_col) >= d))
    return history.select("*", F.explode(hits).alias(name))


def as_of_counts(history: DataFrame, days: Sequence[dt.date], spec: DimensionSpec) -> DataFrame:
    """Per date: distinct keys and distinct rows valid on it (keys non-NULL); every
    requested date appears, with zeros when nothing is valid."""
    keys = list(spec.keys)
    keyed = history
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    tagged = with_as_of_dates(keyed, days, spec)
    rows = tagged.groupBy(*tagged.columns).agg(F.lit(1).alias("__one")).drop("__one")
    per_key = rows.groupBy("as_of", *keys).agg(F.count(F.lit(1)).alias("__rows"))
    per_day = per_key.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("valid_users"), F.sum("__rows").cast("bigint").alias("valid_rows")
    )
    spark = history.sparkSession
    # The requested dates are a parameter of fixed, small size: broadcasting them is safe.
    wanted = spark.createDataFrame([(d,) for d in days], "as_of date")
    return (
        F.broadcast(wanted)
        .join(per_day, "as_of", "left")
        .select(
            "as_of",
            F.coalesce("valid_users", F.lit(0)).cast("bigint").alias("valid_users"),
            F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        )
    )


def _days(col: str) -> Column:
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def version_on(history: DataFrame, days: Sequence[dt.date], spec: DimensionSpec, tag: Sequence[str]) -> DataFrame:
    """Per key: for each date, the version valid on it, chosen by the latest expiry,
    then the latest start. ``<tag>`` holds that row (as a struct) and
    ``<tag>_ambiguous`` is true when different rows still tie.

    One aggregate per key: the maximum and minimum of (expiry, start, row) where
    the dates enter negated for the minimum, so both pick the top (expiry, start)
    and differ only if the tied rows differ.
    """
    keys = list(spec.keys)
    cols = list(history.columns)
    row = F.struct(*[F.col(c) for c in cols])
    tagged = with_as_of_dates(history, days, spec)
    aggs = []
    for d, name in zip(days, tag):
        on_d = F.col("as_of") == _date(d)
        aggs.append(F.max(F.when(on_d, F.struct(_days(spec.exp_col).alias("x"), _days(spec.eff_col).alias("e"), row.alias("r")))).alias(f"__{name}_hi"))
        aggs.append(F.min(F.when(on_d, F.struct((-_days(spec.exp_col)).alias("x"), (-_days(spec.eff_col)).alias("e"), row.alias("r")))).alias(f"__{name}_lo"))
    grouped = tagged.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for name in tag:
        hi, lo = F.col(f"__{name}_hi"), F.col(f"__{name}_lo")
        out.append(hi["r"].alias(name))
        out.append((hi.isNotNull() & ~hi["r"].eqNullSafe(lo["r"])).alias(f"{name}_ambiguous"))
    return grouped.select(*out)


def diff_between(history: DataFrame, day_a, day_b, spec: DimensionSpec) -> DataFrame:
    """Keys whose version differs between two dates: ``added``, ``removed``,
    ``changed`` (a tracked value differs; NULL equals NULL) or ``ambiguous`` when
    the version on either date cannot be chosen."""
    keyed = history
    for k in spec.keys:
        keyed = keyed.where(F.col(k).isNotNull())
    v = version_on(keyed, [day_a, day_b], spec, ["a", "b"])
    a, b = F.col("a"), F.col("b")
    same = F.struct(*[a[c] for c in spec.tracked]).eqNullSafe(F.struct(*[b[c] for c in spec.tracked]))
    change = (
        F.when(a.isNull() & b.isNotNull(), F.lit("added"))
        .when(a.isNotNull() & b.isNull(), F.lit("removed"))
        .when(a.isNull() & b.isNull(), F.lit(None))
        .when(F.col("a_ambiguous") | F.col("b_ambiguous"), F.lit("ambiguous"))
        .when(~same, F.lit("changed"))
    )
    return v.select(*spec.keys, change.alias("change")).where(F.col("change").isNotNull())


def _intervals(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct (key, start, end) intervals with non-NULL key and end."""
    cond = F.col(spec.exp_col).isNotNull()
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return history.where(cond).select(*spec.keys, spec.eff_col, spec.exp_col).dropDuplicates()


def gaps(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Maximal runs of days between a key's first start and last end that no version
    covers: ``gap_start``, ``gap_end``.

    Intervals are sorted per key; a gap opens where an interval starts more than
    a day after the latest end seen so far.
    """
    w = (
        Window.partitionBy(*spec.keys)
        .orderBy(spec.eff_col, spec.exp_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward = F.col(spec.eff_col) <= F.col(spec.exp_col)  # an inverted version covers no day
    iv = _intervals(history, spec).where(forward).withColumn("__reach", F.max(spec.exp_col).over(w))
    return iv.where(F.col(spec.eff_col) > F.date_add("__reach", 1)).select(
        *spec.keys,
        F.date_add("__reach", 1).alias("gap_start"),
        F.date_sub(spec.eff_col, 1).alias("gap_end"),
    )


def integrity_violations(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every row breaking a rule, as distinct (keys, start, end, rule):
    ``null_key``, ``null_exp``, ``eff_after_exp``, ``multiple_current`` (two or more
    distinct open rows of a key), ``overlap`` (a range intersecting that of a
    non-identical row of the same key) and ``repeated_row``.

    Overlaps are found without pairing rows: with a key's distinct rows sorted by
    start, a row overlaps an earlier one when the latest earlier end reaches its
    start, and a later one when the next start falls within its range.
    """
    keys = list(spec.keys)
    eff, exp = F.col(spec.eff_col), F.col(spec.exp_col)
    out_cols = [*keys, spec.eff_col, spec.exp_col]
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()

    counted = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("__n"))
    simple = counted.select(
        *out_cols,
        F.array_compact(
            F.array(
                F.when(null_key, F.lit("null_key")),
                F.when(exp.isNull(), F.lit("null_exp")),
                F.when(eff > exp, F.lit("eff_after_exp")),
                F.when(F.col("__n") > 1, F.lit("repeated_row")),
            )
        ).alias("__rules"),
    ).select(*out_cols, F.explode("__rules").alias("rule"))

    keyed = counted.where(~null_key).drop("__n")
    is_open = exp == F.lit(spec.open_end).cast("date")
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(spec.eff_col, spec.exp_col, *[c for c in history.columns if c not in out_cols])
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flagged = keyed.select(
        *out_cols,
        F.count(F.when(is_open, 1)).over(by_key).alias("__open"),
        is_open.alias("__is_open"),
        F.max(F.when(eff <= exp, exp)).over(before).alias("__reach"),
        # Rows are in order of their start, so the next valid one has the least start of all that follow.
        F.expr(f"lead(if({spec.eff_col} <= {spec.exp_col}, {spec.eff_col}, NULL)) IGNORE NULLS").over(ordered).alias("__next"),
    )
    keyed_rules = flagged.select(
        *out_cols,
        F.array_compact(
            F.array(
                F.when(F.col("__is_open") & (F.col("__open") >= 2), F.lit("multiple_current")),
                F.when(
                    (eff <= exp) & ((F.col("__reach") >= eff) | (F.col("__next") <= exp)),
                    F.lit("overlap"),
                ),
            )
        ).alias("__rules"),
    ).select(*out_cols, F.explode("__rules").alias("rule"))
    return simple.unionByName(keyed_rules).dropDuplicates()


def repair(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Remove legacy defects: identical rows once, then drop a row when another row
    of the key has the same start, a later end and equal tracked values. Rows with a
    NULL key belong to no common key and stay."""
    distinct = history.dropDuplicates()
    null_key = F.lit(False)
    for k in spec.keys:
        null_key = null_key | F.col(k).isNull()
    w = Window.partitionBy(*spec.keys, spec.eff_col, F.struct(*[F.col(c) for c in spec.tracked]))
    latest = F.max(spec.exp_col).over(w)
    return (
        distinct.withColumn("__latest", latest)
        .where(~(F.col(spec.exp_col) < F.col("__latest")) | F.col(spec.exp_col).isNull() | null_key)
        .drop("__latest")
    )


def version_numbers(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct rows of non-NULL keys numbered 1, 2, ... per key by start, then end
    (NULL last); ties broken by the remaining columns so numbering is stable."""
    keyed = history
    for k in spec.keys:
        keyed = keyed.where(F.col(k).isNotNull())
    distinct = keyed.dropDuplicates()
    rest = [c for c in history.columns if c not in (*spec.keys, spec.eff_col, spec.exp_col)]
    w = Window.partitionBy(*spec.keys).orderBy(
        F.col(spec.eff_col).asc_nulls_last(), F.col(spec.exp_col).asc_nulls_last(), *rest
    )
    return distinct.select(
        *spec.keys,
        F.row_number().over(w).cast("int").alias("version_no"),
        spec.eff_col,
        spec.exp_col,
        (F.col(spec.exp_col) == F.lit(spec.open_end).cast("date")).alias("is_current"),
    )


def key_stats(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per non-NULL key: distinct versions, first start, last non-NULL end, and
    whether an open version exists."""
    keyed = history
    for k in spec.keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return (
        keyed.dropDuplicates()
        .groupBy(*spec.keys)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(spec.eff_col).alias("first_eff_dt"),
            F.max(spec.exp_col).alias("last_exp_dt"),
            F.max(F.col(spec.exp_col) == F.lit(spec.open_end).cast("date")).alias("has_current"),
        )
        .select(
            *spec.keys, "versions", "first_eff_dt", "last_exp_dt",
            F.coalesce("has_current", F.lit(False)).alias("has_current"),
        )
    )


def compact(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Merge runs of versions of a key that follow each other without a gap (one
    ends the day before the next starts) and carry equal tracked values (NULL
    equals NULL) into one version: the first version's attributes, its start, and
    the last version's end. Identical rows count once; rows with a NULL key or end
    are kept as they are.

    Useful after the tracked list has been narrowed: versions that were opened
    only by a column no longer tracked fold back into their predecessor.
    """
    keys = list(spec.keys)
    cols = list(history.columns)
    keep = F.col(spec.exp_col).isNotNull()
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    distinct = history.dropDuplicates()
    rest = distinct.where(~keep)
    rows = distinct.where(keep)
    tracked = F.struct(*[F.col(c) for c in spec.tracked])
    w = Window.partitionBy(*keys).orderBy(spec.eff_col, spec.exp_col, *[c for c in cols if c not in (*keys, spec.eff_col, spec.exp_col)])
    marked = rows.select(
        "*",
        F.lag(spec.exp_col).over(w).alias("__prev_exp"),
        F.lag(tracked).over(w).alias("__prev_t"),
        tracked.alias("__t"),
    )
    starts = ~(
        F.coalesce(F.date_add("__prev_exp", 1) == F.col(spec.eff_col), F.lit(False))
        & F.col("__t").eqNullSafe(F.col("__prev_t"))
    )
    grouped = marked.select(
        "*", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__run")
    )
    first = F.min(F.struct(F.col(spec.eff_col), F.struct(*[F.col(c) for c in cols]).alias("row")))
    merged = grouped.groupBy(*keys, "__run").agg(first.alias("__first"), F.max(spec.exp_col).alias("__end"))
    out = merged.select(
        *[
            (F.col("__end") if c == spec.exp_col else F.col("__first")["row"][c]).alias(c)
            for c in cols
        ]
    )
    return out.unionByName(rest)


def recorded(history: DataFrame, spec: DimensionSpec, since=None, until=None) -> DataFrame:
    """What the history said between the days ``since`` and ``until``, as far as its runs
    followed each other: every version as it stood, with ``known_from`` and ``known_to``.

    A version was open from its run on until the run that ended it, and has been closed
    since. So its own dates tell all its earlier states, and no past copies are compared.
    """
    start, end, open_end = F.col(spec.eff_col), F.col(spec.exp_col), _date(spec.open_end)
    state = lambda exp, since, until: F.struct(exp.alias("exp"), since.alias("since"), until.alias("until"))
    states = F.array(state(open_end, start, end), state(end, F.date_add(end, 1), open_end))
    rows = history.select("*", F.explode(states).alias("__state"))
    first, last = F.col("__state.since"), F.col("__state.until")
    return rows.select(
        *[F.col("__state.exp").alias(c) if c == spec.exp_col else F.col(c) for c in history.columns],
        (first if since is None else F.greatest(first, _date(parse_run_date(since)))).alias("known_from"),
        (last if until is None else F.least(last, _date(parse_run_date(until)))).alias("known_to"),
    ).where(F.col("known_from") <= F.col("known_to"))


def known_versions(periods: Sequence[DataFrame]) -> DataFrame:
    """The ``recorded`` states of several periods, each between two corrections, with one
    row per version and unbroken time in which the history held it."""
    states = periods[0]
    for period in periods[1:]:
        states = states.unionByName(period)
    columns = [c for c in states.columns if c not in ("known_from", "known_to")]
    by_version = Window.partitionBy(*columns).orderBy("known_from")
    follows = F.coalesce(F.date_add(F.lag("known_to").over(by_version), 1) == F.col("known_from"), F.lit(False))
    numbered = states.withColumn("__new", (~follows).cast("int")).withColumn("__spell", F.sum("__new").over(by_version))
    return numbered.groupBy(*columns, "__spell").agg(
        F.min("known_from").alias("known_from"), F.max("known_to").alias("known_to")
    ).drop("__spell")
