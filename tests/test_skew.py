"""Hot-key split joins return exactly what an ordinary join returns."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimtrail.operators.skew import hot_keys, split_join


@pytest.fixture()
def skewed(spark):
    # Key "hot" holds most facts; "cold" keys a few each; "gone" has no dimension row.
    facts = spark.range(3000).select(
        F.col("id").alias("fact_id"),
        F.when(F.col("id") < 2000, F.lit("hot"))
        .when(F.col("id") < 2990, F.concat(F.lit("cold"), (F.col("id") % 7).cast("string")))
        .otherwise(F.lit("gone"))
        .alias("k"),
        (F.col("id") % 30).alias("day"),
    )
    dim = spark.createDataFrame(
        [("hot", 0, 9, "h1"), ("hot", 10, 29, "h2")]
        + [(f"cold{i}", 0, 29, f"c{i}") for i in range(7)],
        "k string, lo long, hi long, v string",
    )
    return facts, dim


def rows(df):
    return Counter(tuple(r) for r in df.select("fact_id", "k", "v").collect())


def test_hot_keys_are_found(skewed):
    facts, _ = skewed
    assert hot_keys(facts, "k", share=0.2, min_rows=0) == ["hot"]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_max_rows", [1000, 0])
def test_split_join_equals_plain_join(skewed, how, broadcast_max_rows):
    facts, dim = skewed
    cond = (F.col("f.day") >= F.col("d.lo")) & (F.col("f.day") <= F.col("d.hi"))
    plain = facts.alias("f").join(dim.alias("d"), (F.col("f.k") == F.col("d.k")) & cond, how).select(
        "f.fact_id", "f.k", "d.v"
    )
    split = split_join(facts, dim, "k", how, condition=cond, hot=["hot"], broadcast_max_rows=broadcast_max_rows)
    assert rows(split) == rows(plain)
