"""Named Parquet tables in one folder, one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; filters and projections applied later
    are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` as a file stream with the batch table's schema.

    A table stored as a directory is streamed as that directory; a table stored
    as one file is streamed from its folder, filtered to that file's name.
    """
    from dimtrail.sources.store import _FS

    path = table_path(tables_dir, name)
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if _FS(spark, path).is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
