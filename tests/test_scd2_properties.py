"""Random sequences of snapshots: the merge equals a plain-Python model of the rules,
and the history keeps its laws (one open version per key, ordered non-overlapping
versions, closed versions never change)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimtrail.operators import scd2
from dimtrail.spec import OPEN_END, DimensionSpec

SPEC = DimensionSpec(keys=("id",), tracked=("n",))
RUNS = [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31), dt.date(2020, 4, 30)]

# A snapshot: some of four keys, each with a tracked value (possibly NULL) and a label.
snapshot = st.dictionaries(
    st.sampled_from(["a", "b", "c", "d"]),
    st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.sampled_from(["x", "y"])),
    max_size=4,
)


def model(snapshots):
    """The rules, row by row: returns the final history as a sorted list."""
    closed, current = [], {}
    for day, snap in zip(RUNS, snapshots):
        if not current and not closed:
            current = {k: (k, lab, n, day) for k, (n, lab) in snap.items()}
            continue
        nxt = {}
        for k, row in current.items():
            if k in snap and snap[k][0] == row[2]:
                nxt[k] = row
            else:
                closed.append((*row, day - dt.timedelta(days=1)))
        for k, (n, lab) in snap.items():
            if k not in nxt:
                nxt[k] = (k, lab, n, day)
        current = nxt
    rows = closed + [(*row, OPEN_END) for row in current.values()]
    return sorted(rows, key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(snapshot, min_size=2, max_size=4))
def test_merges_follow_the_rules(spark, snapshots):
    schema = "id string, label string, n int"
    hist = None
    for day, snap in zip(RUNS, snapshots):
        df = spark.createDataFrame([(k, lab, n) for k, (n, lab) in snap.items()], schema)
        if hist is None:
            hist = scd2.initial_load(df, day, SPEC, columns=["id", "label", "n", "eff_dt", "exp_dt"])
        else:
            hist = scd2.merge(hist, df, day, SPEC)
        hist = spark.createDataFrame(hist.collect(), hist.schema)  # keep each plan short
    got = sorted((tuple(r) for r in hist.collect()), key=str)
    assert got == model(snapshots)

    by_key = {}
    for r in got:
        by_key.setdefault(r[0], []).append((r[3], r[4]))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for _, e in spans if e == OPEN_END) <= 1
        assert all(s <= e for s, e in spans)
        assert all(a_end < b_start for (_, a_end), (b_start, _) in zip(spans, spans[1:]))
