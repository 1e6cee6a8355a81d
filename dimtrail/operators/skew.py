"""Joins that stay balanced when one key holds a large share of the facts.

A sort-merge join sends every row of a key to one task, so a key holding a
third of all facts makes one task do a third of the work. ``split_join`` finds
such hot keys with one map-side combined count, joins their facts to a
broadcast copy of their (few) dimension rows where the facts already are, and
joins everything else with an ordinary shuffle join. When the hot keys' dimension
rows are too many to broadcast, both sides of the hot part are salted instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the fact rows, so there are
# never more than 1 / HOT_SHARE hot keys.
HOT_SHARE = 0.02
# ...and at least this many rows: smaller keys never slow a task noticeably.
HOT_MIN_ROWS = 1_000_000
# Largest number of dimension rows of hot keys that is broadcast.
BROADCAST_MAX_ROWS = 2_000_000
SALTS = 64


def hot_keys(facts: DataFrame, key: str, share: float = HOT_SHARE, min_rows: int = HOT_MIN_ROWS) -> list:
    """Values of ``key`` holding at least ``share`` of the rows (and ``min_rows``).

    The per-key count is combined on the map side, so even the hottest key
    shuffles one row per partition; at most ``1 / share`` values reach the driver.
    """
    total = facts.count()
    limit = max(int(total * share), int(min_rows), 1)
    if total < limit:
        return []
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return [r[0] for r in counts.where(F.col("__n") >= limit).select(key).collect() if r[0] is not None]


def split_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
    hot: Sequence | None = None,
    *,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salts: int = SALTS,
) -> DataFrame:
    """``facts`` joined to ``dim`` on equal ``key`` (plus an optional ``condition``
    over ``f.*`` and ``d.*``), keeping the key once, as ``facts.join(dim, ...)`` would.

    ``how`` is ``inner`` or ``left`` (facts preserved). ``hot`` lists the keys to
    split off; by default they are found with :func:`hot_keys`.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_join supports inner and left joins")
    hot = list(hot_keys(facts, key) if hot is None else hot)
    f = facts.alias("f")
    d = dim.alias("d")

    def joined(left: DataFrame, right: DataFrame, hint: str | None) -> DataFrame:
        cond = F.col(f"f.{key}") == F.col(f"d.{key}")
        if condition is not None:
            cond = cond & condition
        r = right.alias("d")
        if hint == "broadcast":
            r = F.broadcast(r)
        out = left.alias("f").join(r, cond, how)
        return out.select("f.*", *[F.col(f"d.{c}") for c in dim.columns if c != key])

    if not hot:
        return joined(f, d, None)
    is_hot = F.col(key).isin(hot)
    facts_hot, facts_cold = facts.where(is_hot), facts.where(~is_hot | F.col(key).isNull())
    dim_hot, dim_cold = dim.where(is_hot), dim.where(~is_hot | F.col(key).isNull())
    cold = joined(facts_cold, dim_cold, None)
    if dim_hot.count() <= broadcast_max_rows:
        hot_part = joined(facts_hot, dim_hot, "broadcast")
    else:
        hot_part = _salted(facts_hot, dim_hot, key, how, condition, salts)
    return cold.unionByName(hot_part)


def _salted(facts, dim, key, how, condition, salts):
    salted_facts = facts.withColumn("__salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salts)))
    salted_dim = dim.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (F.col(f"f.{key}") == F.col(f"d.{key}")) & (F.col("f.__salt") == F.col("d.__salt"))
    if condition is not None:
        cond = cond & condition
    out = salted_facts.alias("f").join(salted_dim.alias("d"), cond, how)
    return out.select(*[F.col(f"f.{c}") for c in facts.columns], *[F.col(f"d.{c}") for c in dim.columns if c != key])
