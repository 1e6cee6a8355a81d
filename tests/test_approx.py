"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import duckdb

from dimtrail.plans import reviews


def exact(sql, tables_dir):
    con = duckdb.connect()
    for name in ("user_snapshots", "user_reviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_users_per_snapshot_within_five_percent(spark, mid_dir):
    truth = dict(exact("SELECT snap_date, COUNT(DISTINCT user_id) FROM user_snapshots GROUP BY 1", mid_dir))
    got = {r.snap_date: r.approx_users for r in reviews.approx_distinct_users_per_snapshot(spark, mid_dir).collect()}
    assert got.keys() == truth.keys()
    assert all(abs(got[d] - truth[d]) <= 0.05 * truth[d] for d in truth)


def test_monthly_reviewers_within_five_percent(spark, mid_dir):
    truth = dict(
        exact("SELECT DATE_TRUNC('month', review_ts)::DATE, COUNT(DISTINCT user_id) FROM user_reviews GROUP BY 1", mid_dir)
    )
    got = {r.month: r.approx_users for r in reviews.approx_monthly_active_reviewers(spark, mid_dir).collect()}
    assert got.keys() == truth.keys()
    assert all(abs(got[m] - truth[m]) <= 0.05 * truth[m] for m in truth)


def test_quantiles_are_values_near_the_exact_rank(spark, mid_dir):
    rows = exact(
        "SELECT snap_date, LIST(review_count ORDER BY review_count) FROM "
        "(SELECT DISTINCT * FROM user_snapshots WHERE user_id IS NOT NULL AND review_count IS NOT NULL) GROUP BY 1",
        mid_dir,
    )
    values = dict(rows)
    for r in reviews.approx_review_count_quantiles(spark, mid_dir).collect():
        vs = values[r.snap_date]
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
