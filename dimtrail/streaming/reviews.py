"""Structured Streaming over the review feed: de-duplication, enrichment, daily counts.

Every query keeps its progress in a checkpoint directory, so a restarted query
resumes after the last committed micro-batch. Outputs are written so that a
micro-batch replayed after a failure cannot add rows twice: the built-in file
sink commits files through its own log, and the de-duplicating sink only
appends reviews that the sink does not hold yet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimtrail.operators.facts import current_version, first_arrival
from dimtrail.operators.skew import hot_keys
from dimtrail.sources.store import ORC_OPTIONS
from dimtrail.spec import DimensionSpec


def review_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviews as a stream of the Parquet files under ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def dedup_to_table(
    stream: DataFrame, sink: str, checkpoint: str, *, key: str = "review_id", arrival: str = "ingested_at",
    written: str = "review_ts",
) -> StreamingQuery:
    """Append each review to ``sink`` once, at its first arrival.

    Per micro-batch: the earliest copy of each review in the batch, minus the
    reviews already in the sink (an anti join on the key). A replayed batch finds
    its own rows in the sink and appends nothing, so restarts never duplicate.
    Copies of a review share the time it was ``written``, by whose month the sink is
    partitioned. A batch therefore reads only the keys of the months that its own
    reviews were written in, however late a copy arrives and however large the sink is.
    """
    columns = list(stream.columns)
    month = F.trunc(F.to_date(written), "month")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_arrival(batch, key, arrival, columns).withColumn(MONTH, month)
        try:
            seen = spark.read.schema(f"{key} {dict(batch.dtypes)[key]}, {MONTH} date").orc(sink)
        except AnalysisException:
            seen = None
        if seen is not None:
            months = [row[0] for row in batch.select(month).distinct().collect()]  # one value per month
            seen = seen.where(F.col(MONTH).isin([m for m in months if m]) | (F.col(MONTH).isNull() if None in months else F.lit(False)))
            firsts = firsts.join(seen.select(key), key, "left_anti")
        firsts.write.mode("append").options(**ORC_OPTIONS).partitionBy(MONTH).orc(sink)

    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


#: The partitions of the table of reviews.
MONTH = "written_month"


def enrich_current_to_files(
    stream: DataFrame, history: DataFrame, spec: DimensionSpec, payload, sink: str, checkpoint: str, hot=None,
) -> StreamingQuery:
    """Attach each arriving review (copies included) to its writer's current version.

    A stream-static left join: the current versions are a static table with one
    row per key. Keys that hold a large share of the feed (``hot``, see
    :func:`busiest_keys`) join a broadcast of their few current rows; the rest
    use an ordinary join. The file sink commits exactly once per batch.
    """
    (key,) = spec.keys
    cur = current_version(history, spec, payload)
    hot = list(hot or [])
    if hot:
        is_hot = F.col(key).isin(hot)
        hot_part = stream.where(is_hot).join(F.broadcast(cur.where(is_hot)), key, "left")
        cold_part = stream.where(~is_hot | F.col(key).isNull()).join(cur.where(~is_hot), key, "left")
        joined = hot_part.unionByName(cold_part)
    else:
        joined = stream.join(cur, key, "left")
    return (
        joined.writeStream.format("orc").options(**ORC_OPTIONS).option("checkpointLocation", checkpoint)
        .option("path", sink).outputMode("append").trigger(availableNow=True).start()
    )


def daily_counts_to_files(
    stream: DataFrame, event_time: str, group: str, lateness: str, sink: str, checkpoint: str,
) -> StreamingQuery:
    """Reviews per day and ``group`` with a watermark of ``lateness`` on the event
    time: a day's count is final once the watermark passes it, and reviews
    arriving after that are dropped instead of reopening it."""
    counts = (
        stream.withWatermark(event_time, lateness)
        .groupBy(F.window(event_time, "1 day").alias("day"), group)
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select(
            # Windows are aligned to UTC days; name each by its UTC date, whatever
            # the session's time zone.
            F.date_from_unix_date(F.floor(F.unix_micros(F.col("day.start")) / MICROS_PER_DAY).cast("int")).alias("day"),
            group,
            "reviews",
        )
    )
    return (
        counts.writeStream.format("orc").options(**ORC_OPTIONS).option("checkpointLocation", checkpoint)
        .option("path", sink).outputMode("append").trigger(availableNow=True).start()
    )


MICROS_PER_DAY = 86_400_000_000


def utc_instant(col: str):
    """A ``timestamp_ntz`` wall-clock time as the instant it names in UTC, so event
    time (which must be a zoned timestamp) does not depend on the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(col)))


def busiest_keys(facts: DataFrame, key: str, **kwargs) -> list:
    """Hot keys of a (static) sample of the feed, for :func:`enrich_current_to_files`."""
    return hot_keys(facts, key, **kwargs)
