"""Structured Streaming merge: each full snapshot that arrives is applied to the history.

Snapshots arrive as files; a file holds whole snapshot dates, so a date never
spans micro-batches. Each micro-batch applies its dates in ascending order as
monthly runs with quarantine, publishing the history after each date. Dates not
after the last published run are skipped, so a micro-batch replayed after a
restart applies nothing twice, and the stream's checkpoint makes sure no file
is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimtrail import jobs
from dimtrail.functions.dates import parse_run_date
from dimtrail.sources.store import HistoryStore


def merge_stream(
    stream: DataFrame,
    store: HistoryStore,
    conform: Callable[[DataFrame, str], DataFrame],
    checkpoint: str,
    quarantine_dir: str,
    date_col: str = "snap_date",
) -> StreamingQuery:
    """Apply every snapshot date of every micro-batch to ``store`` in date order.

    ``conform(batch, date)`` turns one date's rows of a batch into the snapshot
    the merge expects. Quarantined rows of each date go to ``quarantine_dir``. A
    rejected snapshot stops the stream with an error.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch holds a few whole snapshot dates: their distinct values are tiny.
        dates = sorted(r[0] for r in batch.select(date_col).distinct().collect())
        last = store.latest()
        pending = [d for d in dates if last is None or parse_run_date(d) > last]
        if not pending:
            return
        reports = jobs.catch_up(
            store, lambda d: conform(batch.where(F.col(date_col) == d), d), pending,
            quarantine=True, quarantine_dir=quarantine_dir,
        )
        jobs.all_published(reports)  # an error leaves the batch open, so a restart applies it again

    return (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
