"""Publishing a history into a catalog table without exposing partial data.

The new rows are written to a fresh directory first, in the table's own format and
selected by name in its declared column order. Only when that write has completed does
``ALTER TABLE ... SET LOCATION`` switch readers, so they see the old rows or the new ones,
never a mix or an empty table. The old directory stays.

Jobs that replace rows they have read say which directory those came from. The first job
to replace a directory leaves a note in it that names the successor; the file system lets
only one job create that note, so a job that comes second finds out and loses nothing.
The note of a monthly run also has its date, as such a run leaves earlier versions as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dimtrail.sources.store import _FS, ORC_OPTIONS, PublishError

SUCCESSOR = "_replaced_by"


class Superseded(PublishError):
    """Another job has replaced the table's rows since they were read."""


def table_name(prefix: str) -> str:
    """A fresh table name, for jobs that create their own table."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def planned(rows: DataFrame) -> DataFrame:
    """``rows`` with its tables' files resolved, so that it can be read after an external
    table among them is dropped from the catalog."""
    rows.schema  # makes Spark resolve the plan
    return rows


def _described(spark: SparkSession, table: str) -> dict[str, str]:
    return {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def current_folder(spark: SparkSession, table: str) -> str:
    """The directory of the table's rows, after completing a switch that was stopped halfway."""
    folder = found = _described(spark, table)["Location"]
    fs = _FS(spark, folder)
    while fs.exists(f"{folder}/{SUCCESSOR}"):
        folder = fs.read_text(f"{folder}/{SUCCESSOR}").partition("\n")[0]
    if folder != found:
        _switch(spark, table, folder)
    return folder


def newest_after_runs(spark: SparkSession, folder: str) -> str | None:
    """The directory that now holds the rows once read from ``folder``, if only monthly
    runs were published since; None if a job changed the rows in another way."""
    fs = _FS(spark, folder)
    while fs.exists(f"{folder}/{SUCCESSOR}"):
        folder, _, run = fs.read_text(f"{folder}/{SUCCESSOR}").partition("\n")
        if not run:
            return None
    return folder


def _switch(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def _write_like(spark: SparkSession, table: str, rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to ``folder`` as ``table`` stores its own."""
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        raise PublishError(f"{table} is partitioned: its partitions have folders of their own")
    staged = table_name("staged")
    if "." in table:
        staged = f"{table.rpartition('.')[0]}.{staged}"
    _FS(spark, folder).mkdirs(folder)
    spark.sql(f"CREATE TABLE {staged} LIKE {table} LOCATION '{folder}'")
    try:
        if _described(spark, staged).get("Provider", "").lower() == "orc":
            spark.sql(f"ALTER TABLE {staged} SET SERDEPROPERTIES ('compression' = '{ORC_OPTIONS['compression']}')")
        rows.write.insertInto(staged)
    finally:
        spark.sql(f"DROP TABLE {staged}")  # external: the files stay


def publish_table(
    spark: SparkSession, table: str, rows: DataFrame, root: str, *, replaces: str | None = None, before_switch=None,
    run: str | None = None,
) -> str:
    """Replace the rows of ``table`` with ``rows`` (matched by column name) and return
    the directory in ``root`` that now backs it. A missing table is created, as ORC.

    ``replaces`` is the ``current_folder`` that ``rows`` were made from: if another job has
    replaced it meanwhile, this fails with :class:`Superseded` and the table stays as it is.
    ``before_switch`` runs after the write; if it raises, the table stays too. ``run`` is
    the date of a monthly run that all of the change comes from.
    """
    folder = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(table):
        rows.write.mode("errorifexists").options(**ORC_OPTIONS).orc(folder)
        if before_switch is not None:
            before_switch()
        spark.sql(f"CREATE TABLE {table} USING orc LOCATION '{folder}'")
        return folder
    replaces = replaces or current_folder(spark, table)
    target = spark.table(table).schema
    missing = [f.name for f in target.fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"rows lack columns {missing} of table {table}")
    ordered = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    _write_like(spark, table, ordered, folder)
    if before_switch is not None:
        before_switch()
    if not _FS(spark, replaces).create_text(f"{replaces}/{SUCCESSOR}", f"{folder}\n{run}" if run else folder):
        raise Superseded(f"the rows of {table} were replaced by another job")
    _switch(spark, table, folder)
    return current_folder(spark, table)  # follows a job that was faster after the note


def add_columns(spark: SparkSession, table: str, snapshot: DataFrame) -> None:
    """Give the table the columns that only ``snapshot`` has; stored rows have NULL in them."""
    known = spark.table(table).columns
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in snapshot.schema if f.name not in known and not f.name.startswith("__")]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
