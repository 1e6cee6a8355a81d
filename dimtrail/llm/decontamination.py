"""Find benchmark items in a corpus, also when they are reworded.

Latent semantic retrieval: a randomised SVD of the items' TF-IDF passages gives a space in
which windows of every document are compared with every item. What comes close is checked
word by word: a common subsequence with most of the item's words, in order, and the words
of its last sentence, which holds the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.tables import stored
from dimtrail.llm.textblocks import Words, text_slices

#: Documents are compared in windows of two neighbouring steps.
STEP_WORDS = 16
#: Items are cut into passages of at most this many words.
PASSAGE_WORDS = 48
#: Dimensions of the latent space; fewer where there are fewer passages.
RANK = 512
#: Candidates reach this part of the cosine that an exact copy of the passage would have.
CANDIDATE_PART = 0.6
#: An item is found where this share of its words, and of its answer's, appears in order.
LEAST_WORDS, LEAST_ANSWER = 0.7, 0.5
#: Benchmark items sent to the executors at once; more are searched for in blocks.
MAX_ITEMS = 20_000

_FOUND = "doc_id long, item_id long, word_share double, answer_share double"
_BUCKETS = 1 << 16  # of word hashes, for counting words in the corpus


@dataclass(frozen=True)
class Item:
    item_id: int
    words: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class Index:
    """`known` are the items' words (sorted hashes), `axes` their rows in the latent space."""

    items: list[Item]
    weights: np.ndarray
    known: np.ndarray
    axes: np.ndarray
    passages: np.ndarray
    item_of: np.ndarray
    least: np.ndarray


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse frequency of each bucket of words over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        for part in text_slices(batches):
            counts += np.bincount(_bucket(Words(part.column("text")).hashes(lower=True)), minlength=_BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    counted = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(_BUCKETS)
    counts[counted["bucket"].to_numpy(np.int64)] += counted["n"].to_numpy(np.int64)
    return np.log(counts.sum() / counts).astype(np.float32)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def item_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """The different rows of benchmark(item_id, text) by item_id, at most MAX_ITEMS at once."""
    rest = items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    while rows := rest.orderBy("item_id", "text").limit(MAX_ITEMS).collect():
        yield rows
        if len(rows) < MAX_ITEMS:
            return
        number, text = (F.lit(x) for x in rows[-1])
        later = F.col("item_id").isNotNull() if rows[-1].item_id is None else F.col("item_id") > number
        rest = items.where(later | (F.col("item_id").eqNullSafe(number) & (F.col("text") > text)))


def build_index(spark: SparkSession, rows: list[Row], weights: np.ndarray) -> Index:
    """Latent space of some benchmark items. Those without words are left out."""
    items = []
    for row in rows:
        sentences = [x for x in row.text.replace("!", ".").replace("?", ".").split(".") if x.strip()]
        words = Words(pa.array([row.text, sentences[-1] if sentences else ""]))
        hashes, answer = words.hashes(lower=True)[: words.first[1]], words.first[2] - words.first[1]
        if len(hashes):
            items.append(Item(row.item_id, hashes, hashes[-answer:]))
    passages = [(i, part) for i, item in enumerate(items) for part in np.array_split(item.words, -(-len(item.words) // PASSAGE_WORDS))]
    known = np.unique(np.concatenate([item.words for item in items] or [np.zeros(0, np.uint64)]))
    cells = [(p, np.searchsorted(known, part)) for p, (_, part) in enumerate(passages)]
    triples = spark.createDataFrame(
        [(p, sorted(map(int, columns))) for p, columns in cells], "passage long, words array<long>"
    )
    word_weight = weights[_bucket(known)]
    axes = randomised_svd(triples, word_weight, min(RANK, len(passages)))
    vectors = np.zeros((len(passages), axes.shape[1]), np.float32)
    norms = np.zeros(len(passages))
    for p, columns in cells:
        vectors[p] = (axes[columns] * word_weight[columns, None]).sum(0)
        norms[p] = np.sqrt((word_weight[columns] ** 2).sum()) or 1.0
    vectors /= norms[:, None].astype(np.float32)
    share = np.minimum(1, np.array([len(part) for _, part in passages]) / (2 * STEP_WORDS))
    kept = (vectors**2).sum(1)  # what the latent space keeps of a passage
    return Index(items, weights, known, axes, vectors, np.array([i for i, _ in passages], np.int64), CANDIDATE_PART * np.sqrt(share) * kept)


def randomised_svd(passages: DataFrame, weights: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors (words x rank) of the passages' TF-IDF matrix.

    Each round multiplies a random block of vectors by the matrix and its transpose, a sum
    over passages that the tasks add up in parts.
    """
    basis = np.random.default_rng(7).standard_normal((len(weights), rank)).astype(np.float32)
    if not rank:
        return basis
    for _ in range(rounds):
        basis = np.linalg.qr(basis)[0].astype(np.float32)

        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for words in batch.column("words").to_pylist():
                    values = basis[words] * weights[words, None]
                    np.add.at(total, words, weights[words, None] * values.sum(0))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

        parts = passages.coalesce(4).mapInArrow(multiply, "part binary").toLocalIterator()
        basis = sum((np.frombuffer(x.part, np.float32).reshape(basis.shape) for x in parts), np.zeros_like(basis))
    return np.linalg.qr(basis)[0].astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence; a's positions are the bits of one number."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        hit = row & places.get(x, 0)
        if hit:
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _candidates(index: Index, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word position and passage of the windows that come close to a passage."""
    nothing = np.zeros(0, np.int64)
    if not len(hashes) or not len(index.known):
        return nothing, nothing
    counts = np.diff(first)
    steps = -(-counts // STEP_WORDS)
    row = np.repeat(np.arange(len(counts)), steps)
    starts = first[row] + STEP_WORDS * (np.arange(len(row)) - np.repeat(np.cumsum(steps) - steps, steps))
    weight = index.weights[_bucket(hashes)]
    at = np.minimum(np.searchsorted(index.known, hashes), len(index.known) - 1)
    known = index.known[at] == hashes
    energy = np.stack([np.add.reduceat(x, starts) for x in (weight**2, np.where(known, weight**2, 0))])
    ends = np.minimum(starts + 2 * STEP_WORDS, first[1:][row])
    next_step = np.append(row[1:] == row[:-1], False)
    energy[:, :-1] += energy[:, 1:] * next_step[:-1]
    # A window can't be closer to an item than the weight of its words in any item allows.
    near = np.flatnonzero(energy[1] >= np.min(index.least) ** 2 * energy[0])
    found = [(nothing, nothing)]
    for group in np.array_split(near, len(near) // 2048 + 1):
        vectors = np.zeros((len(group), index.axes.shape[1]), np.float32)
        for i, window in enumerate(group):
            inside = np.arange(starts[window], ends[window])
            inside = inside[known[inside]]
            vectors[i] = weight[inside] @ index.axes[at[inside]]
        close = vectors @ index.passages.T >= index.least * np.sqrt(energy[0][group])[:, None]
        window, passage = np.nonzero(close)
        found.append((starts[group[window]], passage))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, word_share, answer_share): the items found in documents(doc_id, text).

    A document and an item make one row, with the best match. NULL, empty and blank texts
    hold nothing, very long ones are searched whole; repeated rows and items count once;
    other columns are ignored. An empty benchmark finds nothing. Each block of MAX_ITEMS
    items reads the documents once.
    """
    spark = documents.sparkSession
    found = spark.createDataFrame([], _FOUND)
    weights = None
    for rows in item_blocks(benchmark):
        weights = word_weights(documents) if weights is None else weights
        index = spark.sparkContext.broadcast(build_index(spark, rows, weights))
        found = found.unionByName(stored(_search(documents, index), "benchmark_leaks"))
        index.destroy()
    return found.groupBy("doc_id", "item_id").agg(F.max("word_share").alias("word_share"), F.max("answer_share").alias("answer_share"))


def _search(documents: DataFrame, index: Broadcast[Index]) -> DataFrame:
    """Every place where an item of the index is found in the documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for part in text_slices(batches):
            words = Words(part.column("text"))
            hashes = words.hashes(lower=True)
            found = []
            position, passage = _candidates(own, hashes, words.first)
            row = np.searchsorted(words.first, position, side="right") - 1
            for doc, at, number in sorted(set(zip(row.tolist(), position.tolist(), own.item_of[passage].tolist(), strict=True))):
                item = own.items[number]
                reach = len(item.words)
                text = hashes[max(words.first[doc], at - reach) : min(words.first[doc + 1], at + 2 * STEP_WORDS + reach)]
                share = common_subsequence(item.words, text) / reach
                answer = common_subsequence(item.answer, text) / max(1, len(item.answer))
                if share >= LEAST_WORDS and answer >= LEAST_ANSWER:
                    found.append((doc, item.item_id, share, answer))
            columns = list(zip(*found, strict=True)) or [[], [], [], []]
            doc_ids = part.column("doc_id").take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.float64())], ["doc_id", "item_id", "word_share", "answer_share"])

    return documents.select("doc_id", "text").mapInArrow(search, _FOUND)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
