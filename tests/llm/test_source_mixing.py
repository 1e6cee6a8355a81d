"""Mixing sources: budgets by repeated sharing, samples against a plain walk in key order."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimtrail.llm import source_mixing


def shared_out(sizes, weights, most=3.0):
    """Share by weight; cap what is above its limit and share the rest again."""
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        level = left / max(1e-300, sum(weights[s] for s in sizes if s not in full))
        above = {s for s in sizes if s not in full and level * weights[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return {s: most * sizes[s] if s in full else level * weights[s] for s in sizes}
        full |= above


def test_targets(spark):
    rng = np.random.default_rng(2)
    for n in (1, 2, 3, 8, 30):
        sizes = {f"s{i:02}": int(x) for i, x in enumerate(rng.pareto(0.6, n) * 10)}
        weights = {s: int(rng.integers(1, 4)) for s in sizes}
        rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight int")
        got = {r.source: r.target for r in source_mixing.targets(rows).collect()}
        assert got == pytest.approx(shared_out(sizes, weights), abs=1e-6)
        assert sum(got.values()) == pytest.approx(sum(sizes.values()))


def corpus(spark, rng):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", int(rng.integers(0, 40)), float(rng.choice([0.5, 1, 2]))) for i in range(4_000)]
    rows += [(-1, None, 5, None), (-1, None, 5, None), (-2, None, None, -1.0), (-3, "none", 0, 1.0), (-4, "one", 1000, 1.0)]
    return spark.createDataFrame(rows, "doc_id long, source string, size int, quality double")


def test_mix_meets_its_targets(spark, monkeypatch):
    documents = corpus(spark, np.random.default_rng(4))
    sources = documents.select("source").distinct().withColumn("weight", F.when(F.col("source") == "hot", 1).otherwise(3))
    rows = source_mixing.mix(documents, sources).collect()
    assert len(rows) == documents.count()
    taken, targets = defaultdict(int), {}
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        assert row.taken >= row.size * int(row.target // row.source_size if row.source_size else 0)
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    # At most one document of a source is taken in part.
    partly = [row.source for row in rows if row.size and row.taken % row.size]
    assert len(partly) == len(set(partly))
    # The same documents are taken again, and however the keys are dealt out to slots.
    monkeypatch.setattr(source_mixing, "SLOTS", 3)
    key = lambda row: (row.doc_id, row.taken)
    assert sorted(map(key, source_mixing.mix(documents.repartition(5), sources).collect())) == sorted(map(key, rows))


def test_good_documents_are_drawn_more_often(spark):
    rows = [(i, "small" if i % 10 == 0 else "large", 10, 2.0 if i % 4 < 2 else 0.5) for i in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size int, quality double")
    weights = spark.createDataFrame([("small", 1), ("large", 4)], "source string, weight int")
    mixed = source_mixing.mix(documents, weights).join(documents.select("doc_id", "quality"), "doc_id")
    share = {r.quality: r.n for r in mixed.where("source = 'large' and taken > 0").groupBy("quality").agg(F.count("*").alias("n")).collect()}
    assert share[2.0] > 1.05 * share[0.5]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size int, quality double")
    assert source_mixing.mix(empty, spark.createDataFrame([], "source string, weight int")).count() == 0
