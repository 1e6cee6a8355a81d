"""The merge as one Spark SQL statement over named views.

For teams that keep their jobs in SQL: the history and the snapshot are
registered as temporary views and the next history is one statement run with
named parameters (``:run_date``, ``:closing``, ``:open_end``), so dates are
typed literals rather than text pasted into the query. The statement has the
same shape as :func:`dimtrail.operators.scd2.merge`: closed rows pass through,
open versions and the snapshot meet as per-key profiles in one full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dimtrail.functions.dates import parse_run_date, previous_day
from dimtrail.operators.scd2 import check_run_date, last_run_date
from dimtrail.spec import DimensionSpec


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _row(cols: Sequence[str]) -> str:
    return ", ".join(_q(c) for c in cols)


def merge_statement(
    history_view: str,
    snapshot_view: str,
    types: Sequence[tuple[str, str]],
    spec: DimensionSpec,
    hidden: Sequence[str] = (),
) -> str:
    """SQL text of the next history. ``types`` is the history layout as (column,
    SQL type) pairs; snapshot values are cast to those types, and the snapshot's
    ``hidden`` columns only take part in telling its rows apart."""
    columns = [c for c, _ in types]
    keys = ", ".join(_q(k) for k in spec.keys)
    values = [c for c in columns if c not in spec.validity]
    exp, eff = _q(spec.exp_col), _q(spec.eff_col)
    tracked = f"struct({_row(spec.tracked)})"
    typed = ", ".join(f"CAST({_q(c)} AS {t}) AS {_q(c)}" for c, t in types if c not in spec.validity)
    identity = _row([*values, *hidden])
    guarded = ", ".join(
        f"""CASE WHEN {" OR ".join(f"{_q(k)} IS NULL" for k in spec.keys)}
                 THEN raise_error('history has a row with a NULL key')
                 WHEN {exp} IS NULL THEN raise_error('history has a row with a NULL expiry date')
                 WHEN {eff} > :run_date THEN raise_error('history has versions after the run date')
                 ELSE {exp} END AS {exp}"""
        if c == spec.exp_col
        else _q(c)
        for c in columns
    )
    null_key = " OR ".join(f"{_q(k)} IS NULL" for k in spec.keys)
    old = []
    new = []
    for c in columns:
        if c == spec.exp_col:
            old.append(f"'{c}', CASE WHEN change_class IN ('changed', 'deleted') THEN :closing ELSE h.{_q(c)} END")
            new.append(f"'{c}', :open_end")
        elif c == spec.eff_col:
            old.append(f"'{c}', h.{_q(c)}")
            new.append(f"'{c}', :run_date")
        else:
            old.append(f"'{c}', h.{_q(c)}")
            new.append(f"'{c}', s.{_q(c)}")
    return f"""
WITH open_rows AS (
  SELECT * FROM {history_view} WHERE {exp} = :open_end
), h_side AS (
  SELECT {keys}, min(struct({_row(columns)})) AS h, min({tracked}) AS h_t, count(1) AS h_n
  FROM (SELECT /*+ REPARTITION({keys}) */ * FROM open_rows) GROUP BY {keys}
), s_side AS (
  SELECT {keys}, min(struct({identity})) AS s, max(struct({identity})) AS s_hi,
         min({tracked}) AS s_t, count(1) AS s_n
  FROM (SELECT {typed}{", " + _row(hidden) if hidden else ""} FROM {snapshot_view}) GROUP BY {keys}
), classified AS (
  SELECT h, s, h_n, s_n,
    CASE
      WHEN h_n > 1 THEN raise_error('history key has several current rows')
      WHEN ({null_key}) AND h_n IS NOT NULL THEN raise_error('history has a current row with a NULL key')
      WHEN {null_key} THEN raise_error('snapshot has a row with a NULL key')
      WHEN s_n IS NOT NULL AND NOT (s <=> s_hi) THEN raise_error('snapshot key is on several distinct rows')
      WHEN h.{eff} > :run_date THEN raise_error('history has versions after the run date')
      WHEN h_n IS NULL THEN 'new'
      WHEN s_n IS NULL THEN 'deleted'
      WHEN h_t <=> s_t THEN 'unchanged'
      ELSE 'changed'
    END AS change_class
  FROM h_side FULL OUTER JOIN s_side USING ({keys})
), emitted AS (
  SELECT inline(array(
    named_struct('__keep', h_n IS NOT NULL, {", ".join(old)}),
    named_struct('__keep', s_n IS NOT NULL AND change_class IN ('new', 'changed'), {", ".join(new)})
  )) FROM classified
)
SELECT {guarded} FROM {history_view} WHERE NOT ({exp} <=> :open_end)
UNION ALL
SELECT {_row(columns)} FROM emitted WHERE __keep
"""


def merge_views(
    spark: SparkSession, history: DataFrame, snapshot: DataFrame, run_date, spec: DimensionSpec, *, last_run=None,
) -> DataFrame:
    """Register both inputs as views and run the merge statement with typed dates.

    Checks the run date against the history's last run first, as the DataFrame
    merge does; a rerun of the last run date is accepted only as a no-op by the
    job layer, so here it is refused.
    """
    day = parse_run_date(run_date)
    if last_run is None:
        last_run = last_run_date(history, spec)
    if check_run_date(day, last_run, spec):
        raise ValueError(f"{day} is the history's last run date; rerun it with the job to check it changes nothing")
    history.createOrReplaceTempView("dimtrail_history")
    snapshot.createOrReplaceTempView("dimtrail_snapshot")
    hidden = [c for c in snapshot.columns if c.startswith("__")]
    text = merge_statement("dimtrail_history", "dimtrail_snapshot", history.dtypes, spec, hidden)
    return spark.sql(text, args={"run_date": day, "closing": previous_day(day), "open_end": spec.open_end})
