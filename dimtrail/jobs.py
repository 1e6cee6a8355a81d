"""Batch jobs that maintain a published history: first run, monthly run, catch-up, corrections.

A history lives in a :class:`~dimtrail.sources.store.HistoryStore`, where a monthly run
rewrites the open versions only, or in a catalog table, which readers know by name and
whose past can be corrected. The jobs ending in ``_on_table`` replace the table's rows
whole. If another job has replaced them meanwhile, they start again from the new rows, so
neither job's work is lost.

Each job validates its run date, derives the next history lazily, writes it into
fresh directories and only then publishes it. Between runs the history is read back from the store, so every
run starts from a short plan over stored files instead of a growing lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimtrail.functions.dates import format_run_date, parse_run_date
from dimtrail.operators import checks
from dimtrail.operators.history import before_run
from dimtrail.operators.scd2 import (
    CHANGED,
    NEW,
    QUARANTINED,
    UNCHANGED,
    RunRejected,
    check_run_date,
    closed_rows,
    current_rows,
    guard_history_rows,
    initial_load,
    key_profile,
    last_run_date,
    merge,
    merge_changes,
    widened,
)
from dimtrail.sources.catalog import Superseded, add_columns, current_folder, newest_after_runs, publish_table
from dimtrail.sources.store import ORC_OPTIONS, HistoryStore
from dimtrail.spec import DimensionSpec


@dataclass(frozen=True)
class RunReport:
    """Outcome of one run: ``published``, ``noop`` (rerun without changes) or ``rejected``."""

    run_date: dt.date
    status: str
    message: str = ""
    counts: dict | None = None


def unique_rows(snapshot: DataFrame, spec: DimensionSpec, quarantine: bool = False) -> DataFrame:
    """One row per key, failing the query on a NULL key or a key on two distinct rows
    (with ``quarantine``, leaving such keys out instead).

    Exact repeats collapse in the same map-side combined aggregate that detects
    conflicts, so validation costs no extra pass.
    """
    cols = list(snapshot.columns)
    prof = key_profile(snapshot, spec.keys, cols, "s")
    null_key = F.lit(False)
    for k in spec.keys:
        null_key = null_key | F.col(k).isNull()
    if quarantine:
        return prof.where(~null_key & F.col("s").eqNullSafe(F.col("s_hi"))).select("s.*")
    checked = (
        F.when(null_key, F.raise_error(F.lit("snapshot has a row with a NULL key")))
        .when(~F.col("s").eqNullSafe(F.col("s_hi")), F.raise_error(
            F.concat(F.lit("snapshot key "), F.to_json(F.struct(*spec.keys)), F.lit(" is on several distinct rows"))
        ))
        .otherwise(F.col("s"))
    )
    return prof.select(checked.alias("s")).select("s.*")


def import_history(store: HistoryStore, history: DataFrame) -> dt.date:
    """Publish an existing history as the store's first version, dated by its latest
    effective date. Rows that break the history's rules fail the import."""
    spec = store.spec
    last = last_run_date(history, spec)
    if last is None:
        raise RunRejected("cannot import an empty history")
    guarded = guard_history_rows(history, spec, last)
    store.publish(last, guarded)
    return last


def first_run(
    store: HistoryStore,
    snapshot: DataFrame,
    run_date,
    *,
    columns: Sequence[str] | None = None,
    allow_empty: bool = False,
    quarantine: bool = False,
    quarantine_dir: str | None = None,
) -> RunReport:
    """Initial load: every snapshot row opens a version on the run date.

    Refuses an existing target, and an empty snapshot unless ``allow_empty``. NULL or repeated keys fail the run before
    anything is published; with ``quarantine`` they are left out instead (and
    written with their reason to ``quarantine_dir`` when given).
    """
    day = parse_run_date(run_date)
    spec = store.spec
    if store.exists():
        raise RunRejected(f"target {store.root} exists")
    if quarantine and quarantine_dir:
        quarantined_rows(snapshot, spec).write.mode("errorifexists").options(**ORC_OPTIONS).orc(
            _attempt_folder(quarantine_dir, day)
        )
    rows = initial_load(unique_rows(snapshot, spec, quarantine), day, spec, columns=columns)
    _publish(store, day, rows, check=_refuse_empty(store, day, allow_empty))
    return RunReport(day, "published")


def _refuse_empty(store: HistoryStore | None, day: dt.date, allow_empty: bool, counts=None):
    """A check before the switch that refuses a run whose snapshot held no keys; the
    count comes from the write itself, so the check costs no extra pass."""

    def check() -> None:
        if allow_empty:
            return
        if counts is not None:
            seen = sum(int(counts.get[c]) for c in (NEW, CHANGED, UNCHANGED, QUARANTINED))
        else:
            seen = store.pending_rows
        if seen == 0:
            raise RunRejected(f"snapshot of {day} is empty; pass allow_empty to close every version")

    return check


def monthly_run(
    store: HistoryStore,
    snapshot: DataFrame,
    run_date,
    *,
    quarantine: bool = False,
    quarantine_dir: str | None = None,
    allow_empty: bool = False,
    widen: bool = False,
) -> RunReport:
    """Apply one full snapshot to the latest published history.

    A run date before the last published run is rejected; a rerun of the last
    run date must change nothing and publishes nothing. With ``quarantine``,
    NULL and conflicting snapshot keys are set aside (and written with their
    reason to a new folder in ``quarantine_dir`` when given) instead of failing the run.
    With ``widen``, columns that only the snapshot has join the history; versions opened
    before have NULL in them. Otherwise they are ignored.
    """
    day = parse_run_date(run_date)
    spec = store.spec
    last = store.latest()
    if last is None:
        raise RunRejected(f"nothing published under {store.root}; run the first load")
    rerun = check_run_date(day, last, spec)
    current = store.read_current()
    if widen:
        current = widened(current, snapshot)
    classes = Observation(f"classes-{format_run_date(day)}")
    changes = merge_changes(current, snapshot, day, spec, quarantine=quarantine, rerun=rerun, observation=classes)
    if rerun:
        try:
            changes.write.format("noop").mode("overwrite").save()
        except PySparkException as exc:
            raise RunRejected(f"rerun of {day} differs from the published run: {_first_line(exc)}") from exc
        return RunReport(day, "noop", "rerun, no changes")
    _publish(store, day, changes, check=_before_switch(snapshot, day, spec, allow_empty, classes, quarantine and quarantine_dir))
    return RunReport(day, "published", counts={k: int(v) for k, v in classes.get.items()})


def _before_switch(snapshot: DataFrame, day: dt.date, spec: DimensionSpec, allow_empty: bool, classes: Observation, quarantine_dir):
    """What a run does between writing the next history and showing it to readers."""
    refuse_empty = _refuse_empty(None, day, allow_empty, classes)

    def check() -> None:
        refuse_empty()
        # Rows set aside are written before the switch; the observed counts say
        # whether there are any, so clean snapshots cost no extra pass.
        if quarantine_dir and (int(classes.get[QUARANTINED]) or int(classes.get["null_key_rows"])):
            quarantined_rows(snapshot, spec).write.mode("errorifexists").options(**ORC_OPTIONS).orc(
                _attempt_folder(quarantine_dir, day)
            )

    return check


def _first_line(exc: Exception) -> str:
    return str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__


def _publish(store: HistoryStore, day: dt.date, rows: DataFrame, check=None) -> None:
    try:
        store.publish(day, rows, before_commit=check)
    except PySparkException as exc:
        raise RunRejected(f"run {day} failed before publishing: {_first_line(exc)}") from exc


def _attempt_folder(root: str, day: dt.date) -> str:
    """A folder of its own for each attempt, so that a stopped run doesn't block the next."""
    return f"{root.rstrip('/')}/{format_run_date(day)}-{uuid.uuid4().hex[:12]}"


def quarantined_rows(snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct snapshot rows whose key is NULL (``null_key``) or appears on two or
    more distinct rows (``conflicting_key``), with that reason."""
    return checks.quarantine(snapshot, spec.keys)


def _report_rejected(snapshot: DataFrame, spec: DimensionSpec, rejected_dir: str | None, day: dt.date) -> None:
    """On the failure path only: write the snapshot rows that break the key rules."""
    if rejected_dir:
        quarantined_rows(snapshot, spec).write.mode("errorifexists").options(**ORC_OPTIONS).orc(
            _attempt_folder(rejected_dir, day)
        )


def catch_up(
    store: HistoryStore,
    snapshot_of: Callable[[str], DataFrame],
    run_dates: Sequence[str],
    valid: dict[str, bool] | None = None,
    *,
    quarantine: bool = False,
    quarantine_dir: str | None = None,
    rejected_dir: str | None = None,
    on_run: Callable[[RunReport], None] | None = None,
    widen: bool = False,
) -> list[RunReport]:
    """Apply every pending run date in order, one published run per date.

    Dates not after the last published run are skipped, so a restarted catch-up
    resumes at the first unpublished date. Without ``quarantine`` the first date
    marked invalid in ``valid`` or failing during its run stops the job with a
    ``rejected`` report, and the snapshot rows that caused it are written to
    ``rejected_dir`` when given; the history stays as published by the previous
    date. Bad keys fail a run from inside its own write, so no separate
    validation pass over the snapshots is needed.
    """
    reports: list[RunReport] = []

    def done(report: RunReport) -> None:
        reports.append(report)
        store.record(report.run_date, "monthly_run", report.status, report.message)
        if on_run:
            on_run(report)

    for text in sorted(run_dates):
        day = parse_run_date(text)
        last = store.latest()
        if last is not None and day <= last:
            continue
        snapshot = snapshot_of(text)
        if not quarantine and valid is not None and not valid.get(text, True):
            _report_rejected(snapshot, store.spec, rejected_dir, day)
            done(RunReport(day, "rejected", "snapshot has NULL or conflicting keys"))
            break
        try:
            report = monthly_run(store, snapshot, day, quarantine=quarantine, quarantine_dir=quarantine_dir, widen=widen)
        except RunRejected as exc:
            _report_rejected(snapshot, store.spec, rejected_dir, day)
            done(RunReport(day, "rejected", str(exc)))
            break
        done(report)
    return reports


def _replace_rows(
    spark: SparkSession, table: str, root: str, next_rows: Callable[[DataFrame], tuple[DataFrame, Callable | None]],
    run: str | None = None,
) -> None:
    """Publish what ``next_rows`` makes of the table's rows, with its check before the
    switch; made again if another job was faster. ``run`` is the date of a monthly run."""
    while True:
        start = current_folder(spark, table)
        rows, check = next_rows(spark.table(table))
        try:
            publish_table(spark, table, rows, root, replaces=start, before_switch=check, run=run)
            return
        except Superseded:
            continue


def first_run_on_table(
    spark: SparkSession, table: str, snapshot: DataFrame, run_date, spec: DimensionSpec, root: str, *,
    columns: Sequence[str] | None = None, overwrite: bool = False, allow_empty: bool = False,
) -> None:
    """Initial load into the catalog table ``table``, which is created when missing.

    Refuses a table that has rows unless ``overwrite`` is requested, and an empty snapshot
    unless ``allow_empty``. Readers see the old history until the new one is complete.
    """
    day = parse_run_date(run_date)
    if spark.catalog.tableExists(table) and not overwrite and not spark.table(table).isEmpty():
        raise RunRejected(f"table {table} has rows; overwrite not requested")
    opened = Observation(f"opened-{uuid.uuid4().hex[:8]}")
    rows = initial_load(unique_rows(snapshot, spec), day, spec, columns=columns).observe(opened, F.count("*").alias("rows"))

    def refuse_empty() -> None:
        if not opened.get["rows"] and not allow_empty:
            raise RunRejected(f"snapshot of {day} is empty; pass allow_empty for an empty history")

    publish_table(spark, table, rows, root, before_switch=refuse_empty)


def monthly_run_on_table(
    spark: SparkSession, table: str, snapshot: DataFrame, run_date, spec: DimensionSpec, root: str, *,
    quarantine: bool = False, quarantine_dir: str | None = None, allow_empty: bool = False, widen: bool = False,
) -> None:
    """Merge a full snapshot into the history that the catalog table ``table`` holds.

    The next history is written to a fresh folder in ``root`` and the table then points
    at it, so readers of the table see the old rows until the new ones are complete and
    after a failed run. Running the same date and snapshot again leaves the rows as they
    are. The options are those of :func:`monthly_run`.
    """
    day = parse_run_date(run_date)
    if widen:
        add_columns(spark, table, snapshot)

    def merged(history: DataFrame) -> tuple[DataFrame, Callable]:
        classes = Observation(f"classes-{uuid.uuid4().hex[:8]}")
        rows = merge(history, snapshot, day, spec, quarantine=quarantine, observation=classes)
        return rows, _before_switch(snapshot, day, spec, allow_empty, classes, quarantine and quarantine_dir)

    _replace_rows(spark, table, root, merged, run=format_run_date(day))


def refresh_untracked_on_table(spark: SparkSession, table: str, snapshot: DataFrame, columns: Sequence[str], spec: DimensionSpec, root: str) -> None:
    """Give the open versions of the table's history the snapshot's values of the untracked
    ``columns``, without opening new versions. Keys that the snapshot lacks keep theirs."""
    keys = list(spec.keys)
    fresh = unique_rows(snapshot, spec).select(*keys, F.struct(*columns).alias("__fresh"))

    def refreshed(history: DataFrame) -> tuple[DataFrame, None]:
        value = lambda c: F.when(F.col("__fresh").isNotNull(), F.col("__fresh")[c]).otherwise(F.col(c)).alias(c)
        current = current_rows(history, spec).join(fresh, keys, "left")
        current = current.select(*[value(c) if c in columns else F.col(c) for c in history.columns])
        return closed_rows(history, spec).unionByName(current), None

    _replace_rows(spark, table, root, refreshed)


@dataclass(frozen=True)
class Correction:
    """A corrected history that readers don't see yet, and the folder it was made from.

    ``ended`` are the versions that took no part in the repeated runs of ``dates``, which
    are published in ``store``.
    """

    ended: DataFrame
    store: HistoryStore
    dates: list[str]
    replaces: str
    reports: list[RunReport]

    @property
    def rows(self) -> DataFrame:
        return self.ended.unionByName(self.store.read()) if self.store.exists() else self.ended


def prepare_correction(
    spark: SparkSession, table: str, snapshot_of: Callable[[str], DataFrame], delivered: Callable[[], Sequence[str]],
    since, spec: DimensionSpec, root: str, *, quarantine: bool = False, quarantine_dir: str | None = None,
) -> Correction:
    """Repeat the runs from ``since`` on, as :func:`correct_on_table` does, without
    publishing the result.

    The history before ``since`` follows from the table's own rows. Versions that ended
    before then take no part in the repeated runs and are copied once.
    """
    start = current_folder(spark, table)
    earlier = before_run(spark.table(table), since, spec)
    still_open = current_rows(earlier, spec)
    dates = _dates_since(delivered, since)
    store = HistoryStore(spark, f"{root.rstrip('/')}/correction-{uuid.uuid4().hex[:12]}", spec)
    options = {"quarantine": quarantine, "quarantine_dir": quarantine_dir}
    reports = []
    if not still_open.isEmpty():
        import_history(store, still_open)
    elif dates:
        reports.append(first_run(store, snapshot_of(dates[0]), dates[0], columns=earlier.columns, **options))
    reports += all_published(catch_up(store, snapshot_of, dates, **options))
    return Correction(closed_rows(earlier, spec), store, dates, start, reports)


def _dates_since(delivered: Callable[[], Sequence[str]], since) -> list[str]:
    return [d for d in sorted(delivered()) if parse_run_date(d) >= parse_run_date(since)]


def _continued(
    spark: SparkSession, table: str, correction: Correction, snapshot_of: Callable[[str], DataFrame], dates: list[str], **options
) -> Correction | None:
    """The correction with the later ones of ``dates`` added, if only monthly runs were
    published since it started. Otherwise None: it has to be made again."""
    newest, done = newest_after_runs(spark, correction.replaces), len(correction.dates)
    if newest is None or dates[:done] != correction.dates or not correction.store.exists():
        return None
    if set(correction.rows.columns) != set(spark.table(table).columns):
        return None
    reports = all_published(catch_up(correction.store, snapshot_of, dates[done:], **options))
    return replace(correction, dates=dates, replaces=newest, reports=correction.reports + reports)


def correct_on_table(
    spark: SparkSession, table: str, snapshot_of: Callable[[str], DataFrame], delivered: Callable[[], Sequence[str]],
    since, spec: DimensionSpec, root: str, *, prepared: Correction | None = None, quarantine: bool = False,
    quarantine_dir: str | None = None,
) -> list[RunReport]:
    """Correct the history in ``table`` after the snapshot of ``since`` came late, was
    delivered again or is withdrawn.

    ``delivered`` lists the run dates of all snapshots that count and were applied. The
    runs from ``since`` on are repeated with them. Readers see the old history until the
    corrected one is complete, and keep it if a run is rejected. A correction may be
    ``prepared`` ahead. If monthly runs were published since it started, the dates that
    ``delivered`` lists by then are added to it. If the history was changed in another way,
    the correction is made again from the new one.
    """
    options = {"quarantine": quarantine, "quarantine_dir": quarantine_dir}
    while True:
        correction = prepared or prepare_correction(spark, table, snapshot_of, delivered, since, spec, root, **options)
        try:
            publish_table(spark, table, correction.rows, root, replaces=correction.replaces)
            return correction.reports
        except Superseded:
            prepared = _continued(spark, table, correction, snapshot_of, _dates_since(delivered, since), **options)


def all_published(reports: Sequence[RunReport]) -> list[RunReport]:
    """The reports, or an error if a run was rejected and so a date is missing."""
    for report in reports:
        if report.status == "rejected":
            raise RunRejected(f"run {report.run_date} was rejected: {report.message}")
    return list(reports)


__all__ = [
    "Correction",
    "QUARANTINED",
    "RunReport",
    "RunRejected",
    "all_published",
    "catch_up",
    "closed_rows",
    "correct_on_table",
    "current_rows",
    "first_run",
    "first_run_on_table",
    "import_history",
    "monthly_run",
    "monthly_run_on_table",
    "prepare_correction",
    "quarantined_rows",
    "refresh_untracked_on_table",
    "unique_rows",
]
