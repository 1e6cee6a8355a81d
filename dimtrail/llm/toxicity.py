"""Toxicity grades of texts by ordinal regression.

A text's score is a weighted sum of its telling words and word beginnings. One set of
weights serves every ordered threshold between severity grades 0 (clean) to 3, and the
output is the expected grade. The model is fitted on a bounded sample of labelled
documents; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.tables import stored
from dimtrail.llm.textblocks import Words, byte_hashes, text_slices

GRADES = 4
#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 20_000
#: Features kept, at most, by how much more often toxic texts hold them.
MAX_FEATURES = 5_000
#: Least standard deviations by which a feature's share of toxic texts exceeds chance.
LEAST_Z = 5.0
#: Lengths in bytes of the word beginnings that count as features, for inflected words.
BEGINNINGS = (6, 7)
#: Documents with at least this expected severity are rejected.
REJECT_FROM = 0.5


@dataclass(frozen=True)
class Model:
    """`features` are sorted hashes; grade k or more has probability logistic(score - thresholds[k - 1])."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        score = np.bincount(row, self.weights[feature] * value, rows)
        return (1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))).sum(1)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning."""
    words = Words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes = byte_hashes(words.data, lower=True)
    long = [words.ends - words.starts > n for n in BEGINNINGS]
    found = [hashes(words.starts, words.ends), *(hashes(words.starts[x], words.starts[x] + n) ^ np.uint64(n) for x, n in zip(long, BEGINNINGS, strict=True))]
    return np.concatenate([row, *(row[x] for x in long)]), np.concatenate(found)


def _matches(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, index in `known`, and 1 + log(occurrences) of each text's known features."""
    row, hashes = _features(texts)
    if not len(known):
        return row[:0], row[:0], np.zeros(0)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    pairs, counts = np.unique(row[hit] * len(known) + at[hit], return_counts=True)
    return pairs // len(known), pairs % len(known), 1 + np.log(counts)


def fit(labelled: DataFrame) -> Model:
    """Learn from labelled(text, toxic): at most SAMPLE_ROWS rows, chosen by the caller.

    The labels say only whether a text is toxic. Its severity follows from how many
    occurrences of telling features it has: thirds of the toxic texts are graded 1, 2, 3.
    Without toxic or without clean texts, every text is graded 0.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            row, hashes = _features(part.column("text"))
            pairs = np.unique(np.stack([row.astype(np.uint64), hashes]), axis=1) if len(row) else np.zeros((2, 0), np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1].view(np.int64)), part.column("toxic").take(pa.array(pairs[0].astype(np.int64)))], ["feature", "toxic"])

    labelled = stored(labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null"), "toxicity_sample")
    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Model(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, 30.0))
    share = toxic / (toxic + clean)
    z = f"(bad - n * {share}D) / sqrt(n * {share * (1 - share)}D)"
    counted = labelled.mapInArrow(distinct, "feature long, toxic int").groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    best = counted.where("bad >= 5 and bad > 0.5 * n").withColumn("z", F.expr(z)).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "feature").limit(MAX_FEATURES)
    known = np.sort(np.array([x.feature for x in best.select("feature").collect()], np.int64).view(np.uint64))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            row, feature, value = _matches(part.column("text"), known)
            ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.ListArray.from_arrays(ends, feature), pa.ListArray.from_arrays(ends, value)], ["toxic", "feature", "value"])

    sample = labelled.mapInArrow(match, "toxic int, feature array<long>, value array<double>").toArrow().combine_chunks()
    lists = pa.chunked_array(sample.column("feature")).combine_chunks()
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    feature, value = lists.flatten().to_numpy(), pa.chunked_array(sample.column("value")).combine_chunks().flatten().to_numpy()
    is_toxic = sample.column("toxic").to_numpy() == 1
    amount = np.bincount(row, np.exp(value - 1), len(lists))
    grade = np.where(is_toxic, 1 + np.searchsorted(np.quantile(amount[is_toxic], [1 / 3, 2 / 3]), amount), 0)
    return _regress(known, row, feature, value, grade)


def _regress(known: np.ndarray, row: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, steps: int = 600, decay: float = 2e-5) -> Model:
    """Minimise the logistic loss summed over all thresholds, a convex problem, by Adam."""
    n, cut = len(grade), np.arange(1, GRADES)
    above = grade[:, None] >= cut
    x = np.concatenate([np.zeros(len(known)), np.linspace(1, 3, GRADES - 1)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        score = np.bincount(row, x[feature] * value, n)
        error = (1 / (1 + np.exp(x[None, len(known) :] - score[:, None])) - above) / n
        slope = np.concatenate([np.bincount(feature, error.sum(1)[row] * value, len(known)) + decay * x[: len(known)], -error.sum(0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return Model(known, x[: len(known)], np.sort(x[len(known) :]))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """`documents` with the column `severity` (double, 0 to 3): the expected grade of its `text`.

    NULL, empty and very long texts are scored like others, whole; all other columns and
    repeated rows pass through. A column called `severity` is replaced.
    """
    documents = documents.drop("severity")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            severity = model.severity(*_matches(part.column("text"), model.features), part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(severity)], [*part.schema.names, "severity"])

    return documents.mapInArrow(grade, documents.withColumn("severity", F.lit(0.0)).schema)


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of at most SAMPLE_ROWS documents with a label, chosen by a hash of the id."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected as toxic."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(labelled_sample(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", "severity", (F.col("severity") >= REJECT_FROM).alias("toxic"))
