"""CSV files through Spark: snapshots as they land, and exports for other readers.

Files are read with their header, double quotes (a doubled quote inside quotes
is one quote) and leading blanks ignored. Every value is read as text and then
conformed by column *name*: a declared schema would be applied by position,
and inferring types costs an extra pass and guesses differently per file.
Files read together must share one header layout, and reading fails on a file whose
header differs from the first one's; landings whose layout changes between run dates are read one run date at a time (see
``dated_path``) and combined by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimtrail.functions.dates import format_run_date, iso_date_or_null, parse_run_date

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def dated_path(template: str, run_date) -> str:
    """The location of one run date's snapshot, e.g. ``.../user_{run_date}*.csv``."""
    return template.format(run_date=format_run_date(parse_run_date(run_date)))


def _reader(spark: SparkSession, encoding: str):
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "true")
        .option("encoding", encoding)
        .option("recursiveFileLookup", "true")
    )


def read_csv_text(spark: SparkSession, path: str | Sequence[str], *, encoding: str = "UTF-8") -> DataFrame:
    """All columns as text, named by the files' header, plus ``_corrupt_record``
    holding the raw line when its field count differs from the header's.

    The header is read first (one line), then the files are read with exactly
    those names, so the reader can tell short and long lines from good ones. A
    byte-order mark, CRLF line ends and blank lines are handled by the reader.
    """
    paths = path if isinstance(path, str) else list(path)
    header = _reader(spark, encoding).csv(paths).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_corrupt_record"]])
    return (
        _reader(spark, encoding)
        .schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        # Parse whole lines even when few columns are used: a pruned parse does
        # not check the field count, and short lines would pass as good ones.
        .option("columnPruning", "false")
        # Values go to columns by position, so every file's header must have these names in this order.
        .option("enforceSchema", "false")
        .csv(paths)
        .toDF(*[c.strip().lstrip("\ufeff") for c in header], "_corrupt_record")
    )


def conform_text(rows: DataFrame, types: Mapping[str, T.DataType], required: Sequence[str]) -> DataFrame:
    """Typed columns ``required`` (in that order) from text columns matched by name.

    Integers and decimals must look like numbers of their type and dates must be
    existing ``yyyy-MM-dd`` days, otherwise the value is NULL and the row is
    marked in ``bad_value``; ``malformed`` marks lines whose field count differs
    from the header's. A missing required column raises.
    """
    header = [c for c in rows.columns if c != "_corrupt_record"]
    missing = [c for c in required if c not in header]
    if missing:
        raise ValueError(f"CSV files lack columns {missing}")
    named = rows
    out, bad = [], F.lit(False)
    for c in required:
        v = F.col(c)
        t = types.get(c, T.StringType())
        if isinstance(t, (T.IntegerType, T.LongType)):
            parsed = F.when(v.rlike(INT_TEXT), F.expr(f"try_cast(`{c}` as {t.simpleString()})"))
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            parsed = F.when(v.rlike(DECIMAL_TEXT), F.expr(f"try_cast(`{c}` as {t.simpleString()})"))
        elif isinstance(t, T.DateType):
            parsed = iso_date_or_null(v)
        else:
            out.append(v.alias(c))
            continue
        bad = bad | (v.isNotNull() & parsed.isNull())
        out.append(parsed.alias(c))
    malformed = F.col("_corrupt_record").isNotNull() if "_corrupt_record" in rows.columns else F.lit(False)
    return named.select(*out, bad.alias("bad_value"), malformed.alias("malformed"))


def read_dated_snapshots(
    spark: SparkSession,
    template: str,
    run_dates: Sequence[str],
    types: Mapping[str, T.DataType],
    required: Sequence[str],
) -> DataFrame:
    """Typed rows of several run dates, each date's files read with their own
    header, combined by name with the run date as ``snap_date``."""
    parts = []
    for d in run_dates:
        rows = conform_text(read_csv_text(spark, dated_path(template, d)), types, required)
        parts.append(rows.withColumn("snap_date", F.lit(format_run_date(parse_run_date(d)))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXPORT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fields may hold line breaks, so a reader takes each file whole: files stay small enough for one task.
EXPORT_FILE_ROWS = 1_000_000


def export_csv(rows: DataFrame, path: str, columns: Sequence[str], max_records_per_file: int = EXPORT_FILE_ROWS) -> None:
    """Write ``columns`` as CSV files with a header into ``path``, which must not exist yet.

    Dates are written as yyyy-MM-dd and numbers in their shortest form. NULL is an empty
    field and empty text a quoted one (``""``).
    """
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in columns])
    text.write.mode("errorifexists").options(**EXPORT_OPTIONS).option("maxRecordsPerFile", max_records_per_file).csv(path)


def read_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records that :func:`export_csv` wrote, every field as its text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    # Spark takes a field for NULL if it equals the null value, by default also a quoted empty one.
    no_field = uuid.uuid4().hex
    return (
        spark.read.options(**EXPORT_OPTIONS).option("multiLine", "true").option("nullValue", no_field)
        .option("enforceSchema", "false").option("mode", "FAILFAST").schema(schema).csv(path)
    )
