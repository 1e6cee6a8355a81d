"""Published histories: versioned ORC directories switched atomically by manifest.

Layout under a store root::

    root/seg/<yyyyMMdd>-<token>/state=closed/   versions closed by that run (append-only)
    root/seg/<yyyyMMdd>-<token>/state=current/  every open version after that run
    root/_published/<yyyyMMdd>                  manifest: the segment directories of the
                                                history as of that run, one per line

A run writes its segment into a fresh directory that no reader knows about, then
publishes by renaming a fully written manifest into ``_published``. Readers take
the latest manifest, so they see the previous history until the rename and the
complete new one after it; a failed run leaves no manifest and changes nothing.

Closed versions never change, so a run rewrites only the open versions and adds
the few it closes: each monthly run costs O(current rows + snapshot), not
O(whole history). Nothing is ever deleted or replaced by the store. To correct or
restart a history, keep it in a catalog table (see ``dimtrail.jobs``).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimtrail.functions.dates import format_run_date, parse_run_date
from dimtrail.spec import DimensionSpec

ORC_OPTIONS = {"compression": "snappy"}


class PublishError(RuntimeError):
    """The store refused or failed to publish a version."""


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for job output inside the session's checkpoint directory.

    The checkpoint directory is the cluster-wide shared folder named by
    ``spark.checkpoint.dir``; it must be set.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise PublishError("spark.checkpoint.dir is not set; set it to a shared folder")
    return f"{base.rstrip('/')}/dimtrail/{name}-{uuid.uuid4().hex[:12]}"


class _FS:
    """Minimal Hadoop FileSystem access through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs.getFileStatus(self._path(p)).isDirectory())

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(p))]

    def write_text(self, p: str, text: str) -> None:
        out = self._fs.create(self._path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def create_text(self, p: str, text: str) -> bool:
        """Create a file with its whole text at once; False if it exists already.

        The rename decides between two writers on file systems that refuse to rename onto
        an existing file, as HDFS does.
        """
        folder, _, name = p.rpartition("/")
        pending = f"{folder}/.pending-{name}-{uuid.uuid4().hex[:12]}"
        self.write_text(pending, text)
        return not self.exists(p) and self.rename(pending, p)

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            while True:
                line = reader.readLine()
                if line is None:
                    break
                lines.append(line)
            return "\n".join(lines)
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))


class HistoryStore:
    """A history published as versions under ``root`` (see the module docstring)."""

    def __init__(
        self, spark: SparkSession, root: str, spec: DimensionSpec, inputs=(), max_records_per_file: int | None = None
    ):
        """``inputs`` are locations the jobs read; a root inside one of them (or
        containing one) is refused. ``max_records_per_file`` bounds the size of the
        written files without a shuffle (Spark's ``maxRecordsPerFile``)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.write_options = dict(ORC_OPTIONS)
        if max_records_per_file:
            self.write_options["maxRecordsPerFile"] = str(int(max_records_per_file))
        self.pending_rows = 0
        self._fs = _FS(spark, self.root)
        for p in inputs:
            if _same_or_inside(p, self.root) or _same_or_inside(self.root, p):
                raise PublishError(f"target {self.root} overlaps input location {p}")

    # -- reading -------------------------------------------------------------
    def published_runs(self) -> list[dt.date]:
        names = self._fs.list_names(f"{self.root}/_published")
        return sorted(parse_run_date(name) for name in names if len(name) == 8 and name.isdigit())

    def latest(self):
        runs = self.published_runs()
        return runs[-1] if runs else None

    def exists(self) -> bool:
        return self.latest() is not None

    def _entries(self, run=None) -> list[tuple]:
        run = self.latest() if run is None else parse_run_date(run)
        if run is None:
            raise PublishError(f"nothing is published under {self.root}")
        if run not in self.published_runs():
            raise PublishError(f"run {run} is not published under {self.root}")
        text = self._fs.read_text(f"{self.root}/_published/{format_run_date(run)}")
        entries = []
        for line in text.splitlines():
            if line.strip():
                path, rows, *rest = line.split("\t") + ["0"]
                until = parse_run_date(rest[0]) if rest and len(rest[0]) == 8 else None
                entries.append((path, int(rows or 0), until))
        return entries

    def manifest(self, run=None) -> list[str]:
        """Directories that make up a published version; the last holds the open versions."""
        return [path for path, _, _ in self._entries(run)]

    def _read(self, dirs: list[str], schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.orc([f"{self.root}/{d}" for d in dirs])

    def schema(self, run=None):
        return self._schema_of(self.manifest(run))

    def _schema_of(self, dirs: list[str]):
        # The open-versions segment always exists (written empty if need be).
        return self.spark.read.orc(f"{self.root}/{dirs[-1]}").schema

    def read(self, run=None, schema=None) -> DataFrame:
        """The whole history as published by ``run`` (default: the latest).

        Columns that joined the history later are NULL in earlier versions. Pass the
        latest ``schema()`` to read an earlier run in the layout of today.
        """
        dirs = self.manifest(run)
        return self._read(dirs, schema or self._schema_of(dirs))

    def read_current(self, run=None) -> DataFrame:
        """Only the open versions: a single segment directory."""
        dirs = self.manifest(run)
        return self._read(dirs[-1:], self._schema_of(dirs))

    # -- writing -------------------------------------------------------------
    def publish(self, run_date, rows: DataFrame, *, before_commit=None) -> dt.date:
        """Write ``rows`` as the segment of ``run_date`` and publish the new version.

        ``rows`` are the open versions after the run plus the versions it closed;
        earlier closed segments are carried by reference. For the first run, they are
        the whole history. ``before_commit`` runs after the write and before the switch;
        if it raises, nothing is published.
        """
        day = parse_run_date(run_date)
        previous = self.latest()
        if previous is not None and day <= previous:
            raise PublishError(f"run {day} is not after the published run {previous}")
        seg = f"seg/{format_run_date(day)}-{uuid.uuid4().hex[:12]}"
        is_current = F.col(self.spec.exp_col) == F.lit(self.spec.open_end).cast("date")
        state = F.when(is_current, F.lit("current")).otherwise(F.lit("closed"))
        visible = [c for c in rows.columns if not c.startswith("__")]
        # Row counts are observed while the segment is written: no second pass.
        counts = Observation(f"segment-{uuid.uuid4().hex[:8]}")
        observed = rows.select(*visible).observe(
            counts,
            F.count(F.when(is_current, 1)).alias("current"),
            F.count(F.when(~is_current | is_current.isNull(), 1)).alias("closed"),
            F.max(F.when(~is_current, F.col(self.spec.exp_col))).alias("closed_until"),
        )
        (
            observed.withColumn("state", state)
            .write.mode("errorifexists")
            .options(**self.write_options)
            .partitionBy("state")
            .orc(f"{self.root}/{seg}")
        )
        written = counts.get
        parts = [] if previous is None else self._entries(previous)[:-1]
        if self._fs.exists(f"{self.root}/{seg}/state=closed"):
            parts.append((f"{seg}/state=closed", int(written["closed"]), written["closed_until"]))
        current_dir = f"{seg}/state=current"
        if not self._fs.exists(f"{self.root}/{current_dir}"):
            self._write_empty(rows.select(*visible), f"{self.root}/{current_dir}")
        parts.append((current_dir, int(written["current"]), None))
        # Rows of this segment, for checks made before the switch.
        self.pending_rows = int(written["current"]) + int(written["closed"])
        if before_commit is not None:
            before_commit()
        self._commit(day, parts)
        return day

    def record(self, run_date, job: str, status: str, message: str = "") -> None:
        """Append one run outcome to the store's run log: one small JSON file per
        record, written directly so that logging costs no Spark job."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = {
            "run_date": format_run_date(parse_run_date(run_date)),
            "job": job,
            "status": status,
            "message": message,
            "recorded_at": now.isoformat(sep=" "),
        }
        self._fs.mkdirs(f"{self.root}/_runs")
        name = f"{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}.json"
        self._fs.write_text(f"{self.root}/_runs/{name}", json.dumps(entry) + "\n")

    def run_log(self) -> DataFrame:
        schema = "run_date string, job string, status string, message string, recorded_at timestamp"
        return self.spark.read.schema(schema).json(f"{self.root}/_runs")

    def row_counts(self, run=None) -> tuple[int, int]:
        """(history rows, current rows) of a published version, from its manifest."""
        entries = self._entries(run)
        return sum(n for _, n, _ in entries), entries[-1][1]

    def read_valid_on(self, day, run=None) -> DataFrame:
        """Versions valid on ``day`` (start <= day <= end), reading only the closed
        segments whose latest expiry reaches ``day``: time travel to a recent date
        skips the bulk of an old history without opening its files."""
        d = parse_run_date(day)
        entries = self._entries(run)
        dirs = [p for p, _, until in entries[:-1] if until is None or until >= d] + [entries[-1][0]]
        rows = self._read(dirs, self._schema_of(dirs))
        lit = F.lit(d).cast("date")
        return rows.where((F.col(self.spec.eff_col) <= lit) & (F.col(self.spec.exp_col) >= lit))

    def _write_empty(self, rows: DataFrame, path: str) -> None:
        empty = self.spark.createDataFrame([], rows.schema)
        empty.write.mode("errorifexists").options(**ORC_OPTIONS).orc(path)

    def _commit(self, day: dt.date, parts: list[tuple]) -> None:
        pub = f"{self.root}/_published"
        self._fs.mkdirs(pub)
        manifest = "".join(_manifest_line(*part) for part in parts)
        if not self._fs.create_text(f"{pub}/{format_run_date(day)}", manifest):
            raise PublishError(f"run {day} was published concurrently")


def _manifest_line(path: str, rows: int, until=None) -> str:
    """``path<TAB>rows[<TAB>latest expiry as yyyyMMdd]``."""
    tail = f"\t{format_run_date(until)}" if until is not None else ""
    return f"{path}\t{rows}{tail}\n"


def _same_or_inside(path: str, root: str) -> bool:
    a = path.rstrip("/")
    b = root.rstrip("/")
    for prefix in ("file:", "file://"):
        a = a[len(prefix):] if a.startswith(prefix) else a
        b = b[len(prefix):] if b.startswith(prefix) else b
    return a == b or a.startswith(b + "/")


def write_orc(df: DataFrame, path: str) -> None:
    """Write Snappy-compressed ORC into a directory that must not exist yet."""
    df.write.mode("errorifexists").options(**ORC_OPTIONS).orc(path)
