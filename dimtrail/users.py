"""Layout of the review site's user dimension and the conforming of its snapshots.

A user snapshot is delivered with 22 columns (``SNAPSHOT_COLUMNS``) plus, in the
snapshot table, the ``snap_date`` it belongs to. The published history keeps the
first 21 of them, narrows ``average_stars`` to 32 bits, parses ``yelping_since``
as a date, renames the extract ``date`` to ``proc_dt`` and adds the validity
columns. The file-based variant keeps the delivered 22 columns as they are and
adds only the validity columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimtrail.functions.dates import iso_date_or_null
from dimtrail.spec import DimensionSpec

KEY = "user_id"

COMPLIMENTS = (
    "compliment_hot",
    "compliment_more",
    "compliment_profile",
    "compliment_cute",
    "compliment_list",
    "compliment_note",
    "compliment_plain",
    "compliment_cool",
    "compliment_funny",
    "compliment_writer",
    "compliment_photos",
)

# The delivered snapshot columns, in their standard order.
SNAPSHOT_COLUMNS = (
    "user_id",
    "name",
    "review_count",
    "yelping_since",
    "useful",
    "funny",
    "cool",
    "fans",
    "elite",
    "average_stars",
    *COMPLIMENTS,
    "date",
)

INT_COLUMNS = ("review_count", "useful", "funny", "cool", "fans", *COMPLIMENTS)

# Tracked columns of the table-based history: all counters and the rating.
TRACKED = ("review_count", "useful", "funny", "cool", "fans", "average_stars", *COMPLIMENTS)

# Tracked columns of the file-based history: the same without two compliments.
TRACKED_SHORT = tuple(c for c in TRACKED if c not in ("compliment_note", "compliment_plain"))

UNTRACKED = ("name", "yelping_since", "elite")

DELIVERED_TYPES = {
    c: (
        T.IntegerType()
        if c in INT_COLUMNS
        else T.DoubleType()
        if c == "average_stars"
        else T.StringType()
    )
    for c in SNAPSHOT_COLUMNS
}

# Attribute columns of the table-based history, in stored order (validity excluded).
HISTORY_VALUE_COLUMNS = (*SNAPSHOT_COLUMNS[:-1],)
HISTORY_COLUMNS = (*HISTORY_VALUE_COLUMNS, "eff_dt", "exp_dt", "proc_dt")

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.DateType()
            if c in ("yelping_since", "eff_dt", "exp_dt")
            else T.FloatType()
            if c == "average_stars"
            else DELIVERED_TYPES.get(c, T.StringType()),
        )
        for c in HISTORY_COLUMNS
    ]
)

FILE_HISTORY_COLUMNS = (*SNAPSHOT_COLUMNS, "eff_dt", "exp_dt")

SPEC = DimensionSpec(keys=(KEY,), tracked=TRACKED)
FILE_SPEC = DimensionSpec(keys=(KEY,), tracked=TRACKED_SHORT)

# Columns prefixed like this only take part in telling snapshot rows apart; they are
# never written to a history.
RAW_PREFIX = "__raw_"


def snapshot_dates(snapshots: DataFrame) -> list[str]:
    """The distinct ``snap_date`` values, ascending (one small aggregate)."""
    return sorted(r[0] for r in snapshots.select("snap_date").distinct().collect())


def delivered(snapshots: DataFrame, snap_date: str | None = None, distinct: bool = True) -> DataFrame:
    """Rows of one snapshot date (or all, keeping ``snap_date``) with the 22 delivered
    columns in standard order; exact repeats removed unless ``distinct`` is False
    (a merge collapses them itself)."""
    cols = [F.col(c).cast(DELIVERED_TYPES[c]).alias(c) for c in SNAPSHOT_COLUMNS]
    if snap_date is None:
        out = snapshots.select("snap_date", *cols)
    else:
        out = snapshots.where(F.col("snap_date") == F.lit(snap_date)).select(*cols)
    return out.dropDuplicates() if distinct else out


def conform(delivered_rows: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Conform delivered rows by name to the history layout (without validity).

    ``yelping_since`` becomes a DATE (empty text gives NULL), ``average_stars`` is
    narrowed to the nearest FLOAT and ``date`` is renamed ``proc_dt``. Text is kept
    byte for byte. With ``keep_raw`` the delivered values of the converted columns
    ride along so that rows differing only before conversion stay distinct.
    """
    missing = [c for c in SNAPSHOT_COLUMNS if c not in delivered_rows.columns]
    if missing:
        raise ValueError(f"snapshot lacks columns {missing}")
    extra = ["snap_date"] if "snap_date" in delivered_rows.columns else []
    out = [F.col(c) for c in extra]
    for c in HISTORY_VALUE_COLUMNS:
        if c == "yelping_since":
            out.append(iso_date_or_null(F.col(c)).alias(c))
        elif c == "average_stars":
            out.append(F.col(c).cast(T.FloatType()).alias(c))
        else:
            out.append(F.col(c).cast(DELIVERED_TYPES[c]).alias(c))
    out.append(F.col("date").alias("proc_dt"))
    if keep_raw:
        out.append(F.col("yelping_since").alias(RAW_PREFIX + "yelping_since"))
        out.append(F.col("average_stars").cast(T.DoubleType()).alias(RAW_PREFIX + "average_stars"))
    return delivered_rows.select(*out)


def snapshot_for_run(snapshots: DataFrame, snap_date: str, keep_raw: bool = True) -> DataFrame:
    """S(D): the conformed snapshot of one run date.

    Exact repeats collapse inside the merge's per-key profile, so no separate
    de-duplication shuffle is spent here.
    """
    rows = snapshots.where(F.col("snap_date") == F.lit(snap_date)).drop("snap_date")
    return conform(rows, keep_raw=keep_raw)


def to_history_layout(df: DataFrame) -> DataFrame:
    """Select and cast by name into the stored history layout."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields])
