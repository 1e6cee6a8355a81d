"""Near-duplicate documents by b-bit MinHash.

A text's set is its distinct shingles of five words. Bands of minima propose pairs, the
minima's low bits, packed into four longs, estimate their similarity, and the full sets
decide. Texts with equal sets are one class from the start, so exact copies cost nothing
beyond their first row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.components import components, groups
from dimtrail.llm.tables import stored
from dimtrail.llm.textblocks import RangeHashes, Words, mix, text_slices

SHINGLE_WORDS = 5
#: Two texts are near-duplicates when they share this percentage of their joint shingles.
SIMILAR_PERCENT = 75

#: 32 bands of 4 minima miss a pair of similarity 0.75 about five times in a million.
BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
LOW_BITS = 2
#: Pairs with a lower estimate are dropped unread; a pair of similarity 0.75 is estimated
#: below it less than once in a million times (5 standard deviations).
LEAST_ESTIMATE = 0.52
#: Minima of few shingles depend on each other, so sets up to this size are compared without an estimate.
SMALL_SET = 32
#: Documents of a bucket that are compared at once with as many others.
BLOCK_DOCUMENTS = 512

_RANDOM = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
_FLIPS, _FACTORS = (_RANDOM[:MINIMA] >> np.uint64(32)).astype(np.uint32), (_RANDOM[MINIMA:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where each text's begin and end.

    Letters A-Z count as a-z. A text of fewer than five words has one shingle, the whole
    sequence; one without words has none.
    """
    words = Words(texts)
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(row))
    ends = np.minimum(at + SHINGLE_WORDS, words.first[1:][row])
    starts = (ends - at == SHINGLE_WORDS) | (at == words.first[:-1][row])
    hashes = RangeHashes(words.hashes(lower=True))(at[starts], ends[starts])
    row = row[starts]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def shingles_in_slices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingles`, for many long texts: only a slice's words are in memory at once."""
    parts = [shingles(part.column("text")) for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])])]
    sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(first) for _, first in parts)])
    return np.concatenate([np.zeros(0, np.uint64), *(sets for sets, _ in parts)]), np.cumsum(sizes)


def signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature, bands) for each row of documents(doc_id, text)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets, first = shingles(part.column("text"))
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            minima = np.zeros((MINIMA, len(sizes)), np.uint32)
            if len(some):
                short = (sets >> np.uint64(32)).astype(np.uint32)
                for i in range(MINIMA):
                    minima[i, some] = np.minimum.reduceat((short ^ _FLIPS[i]) * _FACTORS[i], first[some])
            keys = np.stack([RangeHashes(sets)(first[:-1], first[1:]), RangeHashes(mix(sets))(first[:-1], first[1:])], 1)
            bands = RangeHashes(minima.T.reshape(-1).astype(np.uint64))
            at = np.arange(0, len(sizes) * MINIMA, BAND_ROWS)
            band = mix(bands(at, at + BAND_ROWS) + np.tile(np.arange(BANDS, dtype=np.uint64), len(sizes)))
            # The low bits of a minimum are those of its shingle; mixed with its number, they are independent.
            mixed = mix(minima.T + (np.arange(1, MINIMA + 1, dtype=np.uint64) << np.uint64(32)))
            low = (mixed & np.uint64(2**LOW_BITS - 1)).reshape(len(sizes), -1, 64 // LOW_BITS)
            packed = (low << np.arange(0, 64, LOW_BITS, dtype=np.uint64)).sum(2, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes.astype(np.int64)), _lists(keys), _lists(packed), _lists(band.reshape(-1, BANDS))],
                ["doc_id", "n_shingles", "set_key", "signature", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key array<long>, signature array<long>, bands array<long>")


def _lists(rows: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(rows).view(np.int64).reshape(-1))
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], flat)


def estimate(a: str, b: str) -> Column:
    """Similarity of two signatures: equal groups of low bits, less those equal by chance."""
    longs = range(MINIMA * LOW_BITS // 64)
    apart = [f"bit_count((({a}[{i}] ^ {b}[{i}]) | shiftrightunsigned({a}[{i}] ^ {b}[{i}], 1)) & 6148914691236517205L)" for i in longs]  # 0101... in bits
    chance = 2.0**-LOW_BITS
    return F.expr(f"(1 - ({' + '.join(apart)}) / {MINIMA}D - {chance}D) / {1 - chance}D")


def _can_be_similar(a: str, b: str, size_a: str, size_b: str) -> Column:
    """Whether two signatures and set sizes leave it open that the sets are similar enough."""
    small, large = F.least(size_a, size_b), F.greatest(size_a, size_b)
    return (100 * small >= SIMILAR_PERCENT * large) & ((small <= SMALL_SET) | (estimate(a, b) >= LEAST_ESTIMATE))


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of document ids whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices([whole], "text_a"):
                n = batch.num_rows
                sets, first = shingles_in_slices(pa.concat_arrays([batch.column("text_a"), batch.column("text_b")]))
                sizes = np.diff(first)
                pair = np.repeat(np.arange(2 * n) % n, sizes)
                order = np.lexsort((sets, pair))
                sets, pair = sets[order], pair[order]
                shared = np.bincount(pair[1:][(sets[1:] == sets[:-1]) & (pair[1:] == pair[:-1])], minlength=n)
                similar = 100 * shared >= SIMILAR_PERCENT * (sizes[:n] + sizes[n:] - shared)
                yield batch.select(["a", "b"]).filter(pa.array(similar))

    texts = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id")).join(documents.select("doc_id", "text"), "doc_id")
    both = texts.groupBy("a", "b").agg(*(F.first(F.when(F.col("doc_id") == F.col(x), F.col("text")), ignorenulls=True).alias(f"text_{x}") for x in "ab"))
    return both.mapInArrow(compare, "a long, b long")


def linked_in_buckets(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) that hold together what is linked within the buckets of members(band, doc_id).

    Buckets with common documents are one, so that no pair is compared twice. Large ones are
    cut into blocks, and each task compares two of them by their full sets; it gives out one
    link per document, not all pairs.
    """
    chains = members.join(members.groupBy("band").agg(F.min("doc_id").alias("b")), "band").select(F.col("doc_id").alias("a"), "b")
    chains = components(chains)
    members = chains.select("component", F.col("id").alias("doc_id")).unionByName(chains.select("component", F.col("component").alias("doc_id")).distinct())

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        texts, ids = (pa.chunked_array(block.column(c)).combine_chunks() for c in ("text", "doc_id"))
        sets, first = shingles_in_slices(texts)
        n, sizes = len(ids), np.diff(first)
        row = np.repeat(np.arange(n), sizes)
        _, column, count = np.unique(sets, return_inverse=True, return_counts=True)
        again = count[column] > 1
        row, column = row[again], np.unique(column[again], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((n, n), np.float32)
        columns = int(column[-1]) + 1 if len(column) else 0
        for start in range(0, columns, 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            has = np.zeros((n, min(4096, columns - start)), np.float32)
            has[row[a:b], column[a:b] - start] = 1
            shared += has @ has.T
        x, y = np.nonzero(100 * shared >= SIMILAR_PERCENT * (sizes[:, None] + sizes - shared))
        return pa.table({"a": ids, "b": ids.take(pa.array(groups(n, x, y)))})

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    own = F.pmod(F.hash("doc_id"), "blocks")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    placed = members.join(sizes, "component").select("component", "doc_id", F.inline(others))
    texts = placed.join(documents.select("doc_id", "text"), "doc_id")
    return texts.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long").where("a != b").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of documents(doc_id, text).

    Documents are linked when their shingle sets are similar enough; component_id is the
    smallest doc_id reachable by links, and the document with that id is kept. Texts that
    are NULL, empty or blank have no shingles and are linked with nothing. Repeated rows
    stay, with equal results; other columns are ignored. doc_id must identify a text.
    """
    sets = stored(signatures(documents), "shingle_sets")
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "signature", "bands")).alias("first")).select("set_key", "first.*")
    classes = stored(classes, "shingle_classes")
    signed = classes.select("doc_id", "signature", "n_shingles")
    buckets = classes.select("doc_id", F.explode("bands").alias("band"))

    # The first document of a bucket stands for it: one pair per document joins most groups.
    centers = buckets.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last").drop("last")
    near = buckets.withColumnRenamed("doc_id", "b").join(centers, "band").where("a < b").select("a", "b").distinct()
    near = near.join(signed.toDF("a", "sign_a", "size_a"), "a").join(signed.toDF("b", "sign_b", "size_b"), "b").withColumn("estimate", estimate("sign_a", "sign_b"))
    near = near.where(_can_be_similar("sign_a", "sign_b", "size_a", "size_b")).groupBy("b").agg(F.max(F.struct("estimate", "a")).alias("best")).select("best.a", "b")
    links = stored(confirmed(near, documents), "near_links")
    grouped_ids = components(links)

    # What is still apart within a bucket is compared in blocks.
    grouped = classes.join(grouped_ids.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    members = grouped.select("doc_id", "component", "signature", "n_shingles", F.explode("bands").alias("band"))
    mixed = members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    members = stored(members.join(mixed, "band"), "mixed_buckets")
    # A large bucket is cut into parts, and each part meets the whole bucket in a task of its own.
    cuts = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("cuts"))
    members = members.join(cuts, "band")
    one = members.withColumn("part", F.pmod(F.hash("doc_id"), "cuts")).alias("one")
    other = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).alias("other")
    close = (F.col("one.band") == F.col("other.band")) & (F.col("one.part") == F.col("other.part")) & (F.col("one.component") != F.col("other.component")) & _can_be_similar("one.signature", "other.signature", "one.n_shingles", "other.n_shingles")
    rest = stored(one.join(other, close, "left_semi").select("band", "doc_id"), "rest_of_buckets")
    if not rest.isEmpty():
        grouped_ids = components(grouped_ids.toDF("a", "b").unionByName(linked_in_buckets(rest, documents)))

    found = sets.select("doc_id", "n_shingles", "set_key").join(classes.select("set_key", F.col("doc_id").alias("id")), "set_key", "left").join(grouped_ids, "id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")).withColumn("kept", F.col("component_id") == F.col("doc_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicate documents and keep the first of each group."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
