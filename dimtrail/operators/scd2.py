"""Type 2 dimension maintenance: initial load, classification and merge.

The merge splits the history into closed and current rows. Closed rows are
final and bypass every shuffle. Current rows and the snapshot are each reduced
to one profile row per key (a partial, map-side combined aggregate that also
exposes repeated or conflicting keys) and meet in a single full outer join on
the key. Every joined key gets one change class and emits at most two rows:
the history row (closed at D-1 when changed or deleted) and the snapshot row
(opened at D when new or changed).

Change classes:

* ``unchanged`` -- current in the history and in the snapshot, tracked values equal
* ``changed``   -- current and in the snapshot, some tracked value differs
* ``new``       -- in the snapshot without a current version (also returning keys)
* ``deleted``   -- current but absent from the full snapshot (soft delete)
* ``quarantined`` -- the snapshot holds the key on two or more distinct rows; in
  quarantine mode its current row, if any, is kept as it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.functions.dates import parse_run_date, previous_day
from dimtrail.spec import DimensionSpec

NEW, CHANGED, UNCHANGED, DELETED, QUARANTINED = (
    "new",
    "changed",
    "unchanged",
    "deleted",
    "quarantined",
)

CLASSES = (NEW, CHANGED, UNCHANGED, DELETED, QUARANTINED)
# Pseudo-class of the snapshot rows with a NULL key under quarantine: one group,
# combined on the map side, that opens and closes nothing.
NULL_KEY = "null_key"

HIDDEN_PREFIX = "__"
TRACKED_FIELD = "__tracked"


class RunRejected(ValueError):
    """A run cannot be applied: its run date or its inputs break the rules."""


def _date_lit(day: dt.date) -> Column:
    return F.lit(day).cast("date")


def current_rows(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Open versions: ``exp = open_end``. A NULL expiry is never current."""
    return history.where(F.col(spec.exp_col) == _date_lit(spec.open_end))


def closed_rows(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every row that is not an open version, stored repeats included."""
    return history.where(~F.col(spec.exp_col).eqNullSafe(_date_lit(spec.open_end)))


def value_columns(history_columns: Sequence[str], spec: DimensionSpec) -> list[str]:
    return [c for c in history_columns if c not in spec.validity]


def initial_load(snapshot: DataFrame, run_date, spec: DimensionSpec, columns=None) -> DataFrame:
    """Every snapshot row becomes a version valid from the run date to ``open_end``.

    ``columns`` fixes the output layout (validity columns are placed where they
    appear in it); by default the snapshot's columns followed by the validity pair.
    """
    day = parse_run_date(run_date)
    visible = [c for c in snapshot.columns if not c.startswith(HIDDEN_PREFIX)]
    layout = list(columns) if columns is not None else [*visible, *spec.validity]
    stamped = snapshot.withColumns(
        {spec.eff_col: _date_lit(day), spec.exp_col: _date_lit(spec.open_end)}
    )
    return stamped.select(*layout)


def _q(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _names(cols: Sequence[str]) -> str:
    return ", ".join(_q(c) for c in cols)


def key_profile(
    df: DataFrame, keys: Sequence[str], row_cols: Sequence[str], tag: str, combine_map_side: bool = True
) -> DataFrame:
    """One row per key: the smallest and largest full row as structs and the row count.

    ``lo`` equal to ``hi`` means every row of the key is identical, so exact
    repeats collapse while conflicting rows stay detectable. By default min/max
    combine on the map side, so even a key held by a third of all rows shuffles
    one row per partition. For inputs whose keys are unique by rule, pass
    ``combine_map_side=False``: the rows are shuffled by key first and the
    aggregate runs once on the sorted shuffle output, saving a sort of the input.
    """
    row = F.expr(f"struct({_names(row_cols)})")
    if not combine_map_side:
        df = df.repartition(*[F.col(k) for k in keys])
    return df.groupBy(*keys).agg(
        F.min(row).alias(tag),
        F.max(row).alias(f"{tag}_hi"),
        F.count(F.lit(1)).alias(f"{tag}_n"),
    )


def _keyed_sides(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec, quarantine: bool):
    hist_cols = list(history.columns)
    values = value_columns(hist_cols, spec)
    missing = [c for c in values if c not in snapshot.columns]
    if missing:
        raise RunRejected(f"snapshot lacks history columns {missing}")
    types = dict(history.dtypes)
    extras = [c for c in snapshot.columns if c.startswith(HIDDEN_PREFIX)]
    # The tracked values also travel as one nested struct, so a change is a single
    # null-safe struct comparison instead of a long chain of field comparisons.
    tracked = f"struct({_names(spec.tracked)}) AS {_q(TRACKED_FIELD)}"
    snap = snapshot.selectExpr(
        *[f"CAST({_q(c)} AS {types[c]}) AS {_q(c)}" for c in values], *[_q(c) for c in extras]
    ).selectExpr("*", tracked)
    # Open versions are unique per key by rule (a second one fails the run), so
    # combining them on the map side would only add a sort.
    cur = key_profile(
        current_rows(history, spec).selectExpr("*", tracked), spec.keys, [*hist_cols, TRACKED_FIELD], "h",
        combine_map_side=False,
    )
    stg = key_profile(snap, spec.keys, [*values, *extras, TRACKED_FIELD], "s")
    joined = cur.join(stg, list(spec.keys), "full_outer")
    return joined, hist_cols, values


def _any_null_key(spec: DimensionSpec) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.keys])


def _class_expr(spec: DimensionSpec, quarantine: bool) -> Column:
    """The change class of a joined key, as one SQL CASE expression."""
    key_text = f"to_json(named_struct({', '.join(f'{chr(39)}{k}{chr(39)}, {_q(k)}' for k in spec.keys)}))"
    null_key = " OR ".join(f"{_q(k)} IS NULL" for k in spec.keys)
    if quarantine:
        bad_snapshot, null_snapshot = f"'{QUARANTINED}'", f"'{NULL_KEY}'"
    else:
        bad_snapshot = f"raise_error(concat('snapshot key ', {key_text}, ' is on several distinct rows'))"
        null_snapshot = "raise_error('snapshot has a row with a NULL key')"
    return F.expr(
        f"""CASE
        WHEN h_n > 1 THEN raise_error(concat('history key ', {key_text}, ' has several current rows'))
        WHEN ({null_key}) AND h_n IS NOT NULL THEN raise_error('history has a current row with a NULL key')
        WHEN {null_key} THEN {null_snapshot}
        WHEN s_n IS NOT NULL AND NOT (s <=> s_hi) THEN {bad_snapshot}
        WHEN h_n IS NULL THEN '{NEW}'
        WHEN s_n IS NULL THEN '{DELETED}'
        WHEN h.{_q(TRACKED_FIELD)} <=> s.{_q(TRACKED_FIELD)} THEN '{UNCHANGED}'
        ELSE '{CHANGED}' END"""
    )


def classify(history: DataFrame, snapshot: DataFrame, spec: DimensionSpec, quarantine: bool = False) -> DataFrame:
    """One row per key that is current in the history or present in the snapshot:
    the keys, ``change_class`` and the two sides as structs ``h`` and ``s``.

    Without ``quarantine`` a NULL or conflicting snapshot key, or a key with several
    current rows, fails the query when rows are computed. With it, conflicting keys
    are classed ``quarantined`` and the NULL-key snapshot rows form one row of
    class ``null_key``.
    """
    joined, _, _ = _keyed_sides(history, snapshot, spec, quarantine)
    return joined.select(*spec.keys, _class_expr(spec, quarantine).alias("change_class"), "h", "s")


def last_run_date(history: DataFrame, spec: DimensionSpec):
    """Latest effective date in a history (one-column aggregate), or None if empty."""
    return history.agg(F.max(spec.eff_col)).first()[0]


def widened(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The history with the columns that only ``snapshot`` has, NULL in all its versions."""
    new = [f for f in snapshot.schema if f.name not in history.columns and not f.name.startswith(HIDDEN_PREFIX)]
    return history.withColumns({f.name: F.lit(None).cast(f.dataType) for f in new})


def check_run_date(run_day: dt.date, last_run, spec: DimensionSpec) -> bool:
    """Validate a run date against the history's latest run; True for a rerun."""
    if run_day >= spec.open_end:
        raise RunRejected(f"run date {run_day} is not before the open end {spec.open_end}")
    if last_run is None:
        return False
    if run_day < last_run:
        raise RunRejected(f"run date {run_day} is before the last run {last_run}")
    return run_day == last_run


def merge(
    history: DataFrame,
    snapshot: DataFrame,
    run_date,
    spec: DimensionSpec,
    *,
    quarantine: bool = False,
    last_run=None,
    observation=None,
) -> DataFrame:
    """The whole next history after applying a full snapshot on ``run_date``.

    The snapshot must hold every non-validity column of the history; values are
    cast to the history's types before comparing, and NULL equals NULL.
    Violations of the history's rules (NULL key or expiry, several current rows
    of a key, an effective date after the run) fail the query, as do NULL or
    conflicting snapshot keys unless ``quarantine`` is set. A rerun of the
    latest run date must change nothing, otherwise it fails.

    ``last_run`` is the history's latest run date when the caller knows it (a
    published store does); otherwise it is computed with a one-column aggregate.
    ``observation`` collects the counts that :func:`merge_changes` describes.
    """
    day = parse_run_date(run_date)
    if last_run is None:
        last_run = last_run_date(history, spec)
    rerun = check_run_date(day, last_run, spec)
    emitted = merge_changes(history, snapshot, day, spec, quarantine=quarantine, rerun=rerun, observation=observation)
    passthrough = guard_history_rows(closed_rows(history, spec).select(*history.columns), spec, day)
    return passthrough.unionByName(emitted)


def merge_changes(
    history: DataFrame,
    snapshot: DataFrame,
    run_date,
    spec: DimensionSpec,
    *,
    quarantine: bool = False,
    rerun: bool = False,
    observation=None,
) -> DataFrame:
    """The rows a run writes: every current version after the run plus the versions
    it closes. Closed rows of ``history`` are ignored, so ``history`` may be just
    the current versions; the whole next history is these rows plus the closed
    rows that were already there.

    Given a :class:`pyspark.sql.Observation`, the number of keys per change class
    (and of snapshot rows with a NULL key, ``null_key_rows``) is collected while
    the rows are computed, without another pass.
    """
    day = parse_run_date(run_date)
    joined, hist_cols, _ = _keyed_sides(history, snapshot, spec, quarantine)
    cls = _class_expr(spec, quarantine)
    cls = F.when(
        F.col("h")[spec.eff_col] > _date_lit(day),
        F.raise_error(F.lit(f"history has versions after the run date {day}")),
    ).otherwise(cls)
    if rerun:
        cls = F.when(
            ~cls.isin(UNCHANGED, QUARANTINED, NULL_KEY),
            F.raise_error(F.lit(f"rerun of {day} with a different snapshot")),
        ).otherwise(cls)
    classified = joined.select("h", "s", "h_n", "s_n", cls.alias("change_class"))
    if observation is not None:
        classified = classified.observe(
            observation,
            *[F.count(F.when(F.col("change_class") == c, 1)).alias(c) for c in CLASSES],
            F.count(F.when((F.col("change_class") == QUARANTINED) & F.col("h_n").isNotNull(), 1)).alias(
                "quarantined_current"
            ),
            F.coalesce(F.sum(F.when(F.col("change_class") == NULL_KEY, F.col("s_n"))), F.lit(0)).alias(
                "null_key_rows"
            ),
        )
    closes = F.col("change_class").isin(CHANGED, DELETED)
    opens = F.col("change_class").isin(NEW, CHANGED)

    # Both candidate rows of a key as one SQL expression: the history row (closed
    # the day before the run when changed or deleted) and the snapshot row (opened
    # on the run date when new or changed). Inlined and filtered, at most two rows
    # per key leave the join, all inside generated code.
    closing = f"DATE'{previous_day(day).isoformat()}'"
    opening = f"DATE'{day.isoformat()}'"
    open_end = f"DATE'{spec.open_end.isoformat()}'"
    old_fields, new_fields = [], []
    for c in hist_cols:
        if c == spec.exp_col:
            old_fields.append(f"CASE WHEN change_class IN ('{CHANGED}', '{DELETED}') THEN {closing} ELSE h.{_q(c)} END")
            new_fields.append(open_end)
        elif c == spec.eff_col:
            old_fields.append(f"h.{_q(c)}")
            new_fields.append(opening)
        else:
            old_fields.append(f"h.{_q(c)}")
            new_fields.append(f"s.{_q(c)}")
    names = ["__keep", *hist_cols]
    new_keep = f"s_n IS NOT NULL AND change_class IN ('{NEW}', '{CHANGED}')"
    old_row = _named_struct(names, ["h_n IS NOT NULL", *old_fields])
    new_row = _named_struct(names, [new_keep, *new_fields])
    both = F.expr(f"inline(array({old_row}, {new_row}))")
    return classified.select(both).where(F.col("__keep")).drop("__keep")


def _named_struct(names: Sequence[str], values: Sequence[str]) -> str:
    fields = ", ".join(f"'{n.replace(chr(39), chr(39) * 2)}', {v}" for n, v in zip(names, values))
    return f"named_struct({fields})"


def guard_history_rows(rows: DataFrame, spec: DimensionSpec, day: dt.date) -> DataFrame:
    """History rows unchanged, failing the query on a row that breaks the rules:
    a NULL key, a NULL expiry date, or a start after the run date ``day``."""
    null_key = _any_null_key(spec)
    bad = (
        F.when(null_key, F.raise_error(F.lit("history has a row with a NULL key")))
        .when(F.col(spec.exp_col).isNull(), F.raise_error(F.lit("history has a row with a NULL expiry date")))
        .when(F.col(spec.eff_col) > _date_lit(day), F.raise_error(F.lit(f"history has versions after the run date {day}")))
        .otherwise(F.col(spec.exp_col))
    )
    return rows.withColumn(spec.exp_col, bad)
