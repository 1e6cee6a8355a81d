"""Erasing keys that have left for good, from the dimension and from its facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.operators.skew import split_join


def departed(history: DataFrame, snapshots: DataFrame, key: str, recent: Column) -> DataFrame:
    """The keys that the history or any snapshot holds, but no ``recent`` snapshot does."""
    seen = history.select(key, F.lit(False).alias("recent")).unionByName(snapshots.select(key, recent.alias("recent")))
    by_key = seen.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("recent").alias("recent"))
    return by_key.where(~F.col("recent")).select(key)


def without(rows: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """The rows of all other keys, and those without a key."""
    return rows.join(gone, key, "left_anti").select(*rows.columns)


def detached(facts: DataFrame, gone: DataFrame, key: str, personal: Sequence[str], hot: Sequence | None = None) -> DataFrame:
    """All facts; those of erased keys lose the key and their ``personal`` columns, so totals
    over other columns stay as they are. ``hot`` lists keys with very many facts."""
    marked = split_join(facts, gone.withColumn("__gone", F.lit(True)), key, "left", hot=hot)
    cleared = {c: F.when(F.col("__gone").isNull(), F.col(c)).alias(c) for c in (key, *personal)}
    return marked.select(*[cleared.get(c, F.col(c)) for c in facts.columns])
