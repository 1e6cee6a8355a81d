"""Stored intermediate tables keep their rows and nothing else on disk."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from dimtrail.llm.tables import FREE_SHUFFLES, stored


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}


def test_shuffle_files_go_once_the_rows_are_stored(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.monotonic() + 5
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert sorted(map(tuple, counts.collect())) == [(k, 143 if k < 6 else 142) for k in range(7)]
    assert spark.conf.get(FREE_SHUFFLES) == setting
