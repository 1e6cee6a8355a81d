"""Merge semantics on small hand-built histories and snapshots.

Schema of the examples: id, name, n, stars; key id; tracked n and stars. The
history starts as one row (a, Ann, 1, 4.5) valid from 2018-07-31 to the open end
and the run date is 2018-08-31 unless a test says otherwise.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from dimtrail.operators import scd2
from dimtrail.spec import OPEN_END, DimensionSpec

SPEC = DimensionSpec(keys=("id",), tracked=("n", "stars"))
HIST = "id string, name string, n int, stars float, eff_dt date, exp_dt date"
SNAP = "id string, name string, n int, stars float"
D0 = dt.date(2018, 7, 31)
D1 = dt.date(2018, 8, 31)
CLOSED = dt.date(2018, 8, 30)


def hist(spark, rows):
    return spark.createDataFrame(rows, HIST)


def snap(spark, rows, schema=SNAP):
    return spark.createDataFrame(rows, schema)


def base(spark):
    return hist(spark, [("a", "Ann", 1, 4.5, D0, OPEN_END)])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_unchanged_keeps_the_row(spark):
    out = scd2.merge(base(spark), snap(spark, [("a", "Ann", 1, 4.5)]), "20180831", SPEC)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, OPEN_END)]


def test_changed_closes_and_opens(spark):
    out = scd2.merge(base(spark), snap(spark, [("a", "Ann", 2, 4.5)]), "20180831", SPEC)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, CLOSED), ("a", "Ann", 2, 4.5, D1, OPEN_END)]


def test_new_key_opens_and_others_stay(spark):
    out = scd2.merge(base(spark), snap(spark, [("a", "Ann", 1, 4.5), ("b", "Bo", 3, 1.0)]), "20180831", SPEC)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, OPEN_END), ("b", "Bo", 3, 1.0, D1, OPEN_END)]


def test_missing_key_is_closed_without_tombstone(spark):
    out = scd2.merge(base(spark), snap(spark, [("b", "Bo", 3, 1.0)]), "20180831", SPEC)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, CLOSED), ("b", "Bo", 3, 1.0, D1, OPEN_END)]


def test_returning_key_reopens_after_a_gap(spark):
    first = scd2.merge(base(spark), snap(spark, [("b", "Bo", 3, 1.0)]), "20180831", SPEC)
    out = scd2.merge(first, snap(spark, [("a", "Ann", 1, 4.5), ("b", "Bo", 3, 1.0)]), "20180930", SPEC)
    a = [r for r in rows(out) if r[0] == "a"]
    assert a == [("a", "Ann", 1, 4.5, D0, CLOSED), ("a", "Ann", 1, 4.5, dt.date(2018, 9, 30), OPEN_END)]


def test_reverting_value_gives_three_versions(spark):
    h = base(spark)
    for day, n in (("20180831", 2), ("20180930", 1)):
        h = scd2.merge(h, snap(spark, [("a", "Ann", n, 4.5)]), day, SPEC)
    assert [r.n for r in sorted(h.collect(), key=lambda r: r.eff_dt)] == [1, 2, 1]


def test_untracked_change_alone_is_ignored(spark):
    out = scd2.merge(base(spark), snap(spark, [("a", "Anne", 1, 4.5)]), "20180831", SPEC)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, OPEN_END)]


def test_untracked_change_rides_along_with_tracked(spark):
    out = scd2.merge(base(spark), snap(spark, [("a", "Anne", 2, 4.5)]), "20180831", SPEC)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, CLOSED), ("a", "Anne", 2, 4.5, D1, OPEN_END)]


@pytest.mark.parametrize("old,new", [(1, None), (None, 1)])
def test_value_to_null_or_back_is_a_change(spark, old, new):
    h = hist(spark, [("a", "Ann", old, 4.5, D0, OPEN_END)])
    out = scd2.merge(h, snap(spark, [("a", "Ann", new, 4.5)]), "20180831", SPEC)
    assert len(rows(out)) == 2


def test_null_equals_null(spark):
    h = hist(spark, [("a", "Ann", None, 4.5, D0, OPEN_END)])
    out = scd2.merge(h, snap(spark, [("a", "Ann", None, 4.5)]), "20180831", SPEC)
    assert rows(out) == [("a", "Ann", None, 4.5, D0, OPEN_END)]


def test_untracked_column_list_decides(spark):
    only_stars = SPEC.with_tracked(("stars",))
    out = scd2.merge(base(spark), snap(spark, [("a", "Ann", 2, 4.5)]), "20180831", only_stars)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, OPEN_END)]


def test_double_snapshot_is_narrowed_before_comparing(spark):
    h = hist(spark, [("a", "Ann", 1, 4.1, D0, OPEN_END)])
    s = snap(spark, [("a", "Ann", 1, 4.1)], "id string, name string, n int, stars double")
    out = scd2.merge(h, s, "20180831", SPEC)
    assert len(rows(out)) == 1


def test_columns_match_by_name(spark):
    s = snap(spark, [(4.5, 1, "Ann", "a")], "stars float, n int, name string, id string")
    out = scd2.merge(base(spark), s, "20180831", SPEC)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, OPEN_END)]


def test_missing_column_is_rejected(spark):
    s = snap(spark, [("a", "Ann", 1)], "id string, name string, n int")
    with pytest.raises(scd2.RunRejected):
        scd2.merge(base(spark), s, "20180831", SPEC)


def test_exact_repeats_in_the_snapshot_collapse(spark):
    out = scd2.merge(base(spark), snap(spark, [("a", "Ann", 2, 4.5)] * 3), "20180831", SPEC)
    assert len(rows(out)) == 2


@pytest.mark.parametrize(
    "snapshot",
    [
        [("a", "Ann", 1, 4.5), ("a", "Ann", 2, 4.5)],  # one key on two different rows
        [(None, "Nobody", 1, 4.5)],  # NULL key
    ],
)
def test_bad_snapshot_keys_fail(spark, snapshot):
    with pytest.raises(PySparkException):
        scd2.merge(base(spark), snap(spark, snapshot), "20180831", SPEC).collect()


def test_bad_keys_are_quarantined_on_request(spark):
    s = snap(spark, [("a", "Ann", 1, 4.5), ("a", "Ann", 2, 4.5), (None, "x", 1, 1.0), ("b", "Bo", 3, 1.0)])
    out = scd2.merge(base(spark), s, "20180831", SPEC, quarantine=True)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, OPEN_END), ("b", "Bo", 3, 1.0, D1, OPEN_END)]


def test_two_current_rows_fail(spark):
    h = hist(spark, [("a", "Ann", 1, 4.5, D0, OPEN_END), ("a", "Ann", 2, 4.5, D0, OPEN_END)])
    with pytest.raises(PySparkException):
        scd2.merge(h, snap(spark, [("a", "Ann", 1, 4.5)]), "20180831", SPEC).collect()


def test_null_expiry_fails(spark):
    h = hist(spark, [("a", "Ann", 1, 4.5, D0, OPEN_END), ("b", "Bo", 1, 4.5, D0, None)])
    with pytest.raises(PySparkException):
        scd2.merge(h, snap(spark, [("a", "Ann", 1, 4.5)]), "20180831", SPEC).collect()


@pytest.mark.parametrize("run", ["20180630", "20180231", "2018-08-31", "21000101"])
def test_stale_invalid_or_open_end_run_dates_are_rejected(spark, run):
    with pytest.raises(ValueError):
        scd2.merge(base(spark), snap(spark, [("a", "Ann", 2, 4.5)]), run, SPEC)


def test_rerun_with_same_snapshot_is_a_noop_and_with_other_fails(spark):
    s1 = snap(spark, [("a", "Ann", 2, 4.5)])
    first = scd2.merge(base(spark), s1, "20180831", SPEC)
    expected = rows(first)
    assert rows(scd2.merge(first, s1, "20180831", SPEC)) == expected
    with pytest.raises(PySparkException):
        scd2.merge(first, snap(spark, [("a", "Ann", 3, 4.5)]), "20180831", SPEC).collect()


def test_empty_snapshot_closes_everything(spark):
    out = scd2.merge(base(spark), snap(spark, []), "20180831", SPEC)
    assert rows(out) == [("a", "Ann", 1, 4.5, D0, CLOSED)]


def test_leap_day(spark):
    h = hist(spark, [("a", "Ann", 1, 4.5, dt.date(2020, 1, 31), OPEN_END)])
    out = scd2.merge(h, snap(spark, [("a", "Ann", 2, 4.5)]), "20200301", SPEC)
    assert dt.date(2020, 2, 29) in [r[5] for r in rows(out)]


def test_closed_rows_pass_through_untouched(spark):
    h = hist(spark, [("a", "Ann", 0, 4.5, dt.date(2018, 6, 30), dt.date(2018, 7, 30))] * 2 + [("a", "Ann", 1, 4.5, D0, OPEN_END)])
    out = scd2.merge(h, snap(spark, []), "20180831", SPEC)
    assert rows(out).count(("a", "Ann", 0, 4.5, dt.date(2018, 6, 30), dt.date(2018, 7, 30))) == 2


def test_golden_four_versions(spark):
    """Four one-row snapshots of one user give the four versions of the sample history."""
    spec = DimensionSpec(keys=("user_id",), tracked=("useful", "average_stars"))
    schema = "user_id string, name string, yelping_since date, useful int, elite string, average_stars double"
    since = dt.date(2011, 12, 20)
    steps = [
        ("20180731", 0, "None", 5.0),
        ("20180831", 2500, "2015 2016 2017", 4.5),
        ("20180930", 3000, "2015 2016 2018", 3.5),
        ("20181031", 3400, "2015 2017 2018", 4.0),
    ]
    layout = ["user_id", "name", "yelping_since", "useful", "elite", "average_stars", "eff_dt", "exp_dt"]
    h = None
    for day, useful, elite, stars in steps:
        s = spark.createDataFrame([("u1", "Jenna", since, useful, elite, stars)], schema)
        h = scd2.initial_load(s, day, spec, columns=layout) if h is None else scd2.merge(h, s, day, spec)
    got = sorted((r.useful, r.elite, r.average_stars, r.eff_dt, r.exp_dt) for r in h.collect())
    assert got == [
        (0, "None", 5.0, dt.date(2018, 7, 31), dt.date(2018, 8, 30)),
        (2500, "2015 2016 2017", 4.5, dt.date(2018, 8, 31), dt.date(2018, 9, 29)),
        (3000, "2015 2016 2018", 3.5, dt.date(2018, 9, 30), dt.date(2018, 10, 30)),
        (3400, "2015 2017 2018", 4.0, dt.date(2018, 10, 31), OPEN_END),
    ]


def test_classes(spark):
    s = snap(spark, [("a", "Ann", 2, 4.5), ("b", "Bo", 1, 1.0)])
    h = hist(spark, [("a", "Ann", 1, 4.5, D0, OPEN_END), ("c", "Cy", 1, 1.0, D0, OPEN_END)])
    got = sorted((r.id, r.change_class) for r in scd2.classify(h, s, SPEC).collect())
    assert got == [("a", "changed"), ("b", "new"), ("c", "deleted")]


def test_merge_plan_has_one_join_and_no_python(spark):
    h = base(spark)
    out = scd2.merge(h, snap(spark, [("a", "Ann", 2, 4.5)]), "20180831", SPEC)
    plan = out._jdf.queryExecution().executedPlan().toString()
    joins = sum(plan.count(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin"))
    assert joins == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_compaction_folds_only_adjacent_equal_versions(spark):
    from dimtrail.operators.history import compact

    d = dt.date
    h = hist(
        spark,
        [
            ("a", "Ann", 1, 4.5, d(2018, 1, 31), d(2018, 2, 27)),
            ("a", "Anne", 1, 4.5, d(2018, 2, 28), d(2018, 3, 30)),  # adjacent, same n: folds
            ("a", "Ann", 2, 4.5, d(2018, 3, 31), d(2018, 4, 29)),  # n changes: new version
            ("a", "Ann", 2, 4.5, d(2018, 5, 31), OPEN_END),  # after a gap: new version
            ("b", "Bo", None, 1.0, d(2018, 1, 31), d(2018, 2, 27)),
            ("b", "Bo", None, 2.0, d(2018, 2, 28), OPEN_END),  # NULL equals NULL: folds
        ],
    )
    got = rows(compact(h, SPEC.with_tracked(("n",))))
    assert got == rows(
        hist(
            spark,
            [
                ("a", "Ann", 1, 4.5, d(2018, 1, 31), d(2018, 3, 30)),
                ("a", "Ann", 2, 4.5, d(2018, 3, 31), d(2018, 4, 29)),
                ("a", "Ann", 2, 4.5, d(2018, 5, 31), OPEN_END),
                ("b", "Bo", None, 1.0, d(2018, 1, 31), OPEN_END),
            ],
        )
    )
