"""Intermediate tables shared by all executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dimtrail.sources.store import scratch_root

#: Lets Spark delete a query's shuffle files when it ends, not when their plan is garbage collected.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the session's checkpoint folder and read it back.

    Cuts the lineage: what follows neither repeats the work nor depends on the
    executors that did it. So the shuffle files behind the rows go at once.
    """
    spark = df.sparkSession
    path = scratch_root(spark, name) + "/rows"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like `stored`, with the rows dealt out by `key`, so that a later join or grouping
    on it doesn't shuffle them again.

    Only a catalog table can carry that layout, so the files are registered for the
    moment in which Spark plans to read them.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_root(spark, name) + "/rows"
    df.write.option("compression", "zstd").option("path", path).bucketBy(parts, key).saveAsTable(table)
    rows = spark.table(table)
    rows.schema  # planned
    spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
    return rows
