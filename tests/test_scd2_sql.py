"""The merge as a Spark SQL statement equals the DataFrame merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from support import rows_of_spark
from dimtrail import users
from dimtrail.operators import scd2, scd2_sql
from dimtrail.sources.tables import Tables
from dimtrail.spec import OPEN_END, DimensionSpec


def test_equals_dataframe_merge_on_the_tables(spark, mid_dir):
    t = Tables(spark, mid_dir)
    h, s = t.user_history, users.snapshot_for_run(t.user_snapshots, "20180731")
    want = rows_of_spark(scd2.merge(h, s, "20180731", users.SPEC))
    assert rows_of_spark(scd2_sql.merge_views(spark, h, s, "20180731", users.SPEC)) == want


def test_edge_cases(spark):
    spec = DimensionSpec(keys=("id",), tracked=("n",))
    d0 = dt.date(2018, 7, 31)
    h = spark.createDataFrame(
        [("a", 1, d0, OPEN_END), ("b", None, d0, OPEN_END), ("c", 1, dt.date(2018, 6, 30), dt.date(2018, 7, 30))],
        "id string, n int, eff_dt date, exp_dt date",
    )
    s = spark.createDataFrame([("a", 2), ("b", None), ("d", 5), ("d", 5)], "id string, n int")
    want = rows_of_spark(scd2.merge(h, s, "20180831", spec))
    assert rows_of_spark(scd2_sql.merge_views(spark, h, s, "20180831", spec)) == want
    bad = spark.createDataFrame([("a", 2), ("a", 3)], "id string, n int")
    with pytest.raises(PySparkException):
        scd2_sql.merge_views(spark, h, bad, "20180831", spec).collect()
