"""Work on each distinct pre-token of a corpus once.

A tokenizer first splits a text into pre-tokens (words with their leading blank, runs
of digits, punctuation) and then looks at each alone. Natural text repeats its words,
so the costly part is needed only once per distinct word:

1. `split_texts` packs the texts of a task into blocks. A block holds its distinct
   words once, and each text as numbers of those words.
2. `evaluate_words` shuffles the blocks' word lists by a hash of the word and evaluates
   each word once.
3. `assemble` brings the values back to their blocks and puts each text together.

A block sends a word once, however often it occurs, so very frequent words don't gather
in one task. Lists travel compressed: they are nearly all that is shuffled.
"""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtrail.llm.textblocks import byte_hashes, text_bytes, text_slices

#: Text in a block, in UTF-8 bytes; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20

#: How byte-level BPE vocabularies of this family split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORDS = "array<struct<bucket: int, lengths: binary, letters: binary>>"
_BLOCKS = f"block long, words {_WORDS}, word_order binary, doc_ids array<long>, n_bytes array<long>, lengths array<int>, numbers binary, counts binary"


def split_texts(documents: DataFrame, splitter: Callable[[], Callable[[str], list[str]]], positions: bool) -> DataFrame:
    """One row per block of texts; `splitter()` makes the splitting function in each task.

    With `positions`, `numbers` are the texts' words in order. Without, they are each
    text's distinct words, and `counts` says how often each occurs. NULL text is empty.
    """
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter()
        block = _Block()
        for part in text_slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                block.add(doc_id, text or "", split, positions)
                if block.size >= BLOCK_BYTES:
                    yield block.row(buckets)
                    block = _Block()
        if block.doc_ids:
            yield block.row(buckets)

    return documents.select("doc_id", "text").mapInArrow(pack, _BLOCKS)


class _Block:
    def __init__(self) -> None:
        self.size = 0
        self.numbering: dict[str, int] = defaultdict(count().__next__)
        self.doc_ids, self.n_bytes, self.lengths, self.numbers, self.counts = [], [], [], [], []

    def add(self, doc_id: int, text: str, split: Callable[[str], list[str]], positions: bool) -> None:
        words = split(text)
        numbers = np.fromiter(map(self.numbering.__getitem__, words), np.int32, len(words))
        if not positions:
            numbers, counts = np.unique(numbers, return_counts=True)
            self.counts.append(counts.astype(np.int32))
        self.doc_ids.append(doc_id)
        self.n_bytes.append(len(text.encode()))
        self.lengths.append(len(numbers))
        self.numbers.append(numbers)
        self.size += self.n_bytes[-1] + 64

    def row(self, buckets: int) -> pa.RecordBatch:
        numbers = np.concatenate(self.numbers)
        by_frequency = np.argsort(-np.bincount(numbers, minlength=len(self.numbering)), kind="stable")
        rank = np.empty(len(by_frequency), np.int32)  # frequent words get small numbers, which compress well
        rank[by_frequency] = np.arange(len(by_frequency), dtype=np.int32)
        words = pa.array(self.numbering, pa.string()).take(pa.array(by_frequency))
        data, ends = text_bytes(words)
        bucket = (byte_hashes(data)(ends[:-1], ends[1:]) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        data, ends = text_bytes(words.take(pa.array(order)))
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)) if len(order) else order
        lists = [
            {"bucket": bucket[order[a]], "lengths": pack_ints(np.diff(ends[a : b + 1])), "letters": pa.compress(data[ends[a] : ends[b]], "zstd", asbytes=True)}
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)
        ]
        columns = {
            "block": pa.array([secrets.randbits(63)]),
            "words": pa.array([lists], pa.list_(pa.struct([("bucket", pa.int32()), ("lengths", pa.binary()), ("letters", pa.binary())]))),
            "word_order": pa.array([pack_ints(order)]),
            "doc_ids": pa.array([self.doc_ids], pa.list_(pa.int64())),
            "n_bytes": pa.array([self.n_bytes], pa.list_(pa.int64())),
            "lengths": pa.array([self.lengths], pa.list_(pa.int32())),
            "numbers": pa.array([pack_ints(rank[numbers])]),
            "counts": pa.array([pack_ints(np.concatenate(self.counts) if self.counts else numbers[:0])]),
        }
        return pa.RecordBatch.from_pydict(columns)


def pack_ints(values: np.ndarray) -> bytes:
    """Compress int32 values; their high bytes, mostly zero, lie together."""
    planes = np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack_ints(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd"), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<i4").reshape(n)


def evaluate_words(blocks: DataFrame, evaluator: Callable[[], Callable[[list[str]], list[list[int]]]]) -> DataFrame:
    """The values of each block's words, as packed lists: (block, bucket, sizes, value).

    `evaluator()` makes a function from distinct words to their values in each task.
    """

    made = []  # by the first bucket of a task

    def evaluate(bucket: pa.Table) -> pa.Table:
        if not made:
            made.append(evaluator())
        lengths = [unpack_ints(x) for x in bucket.column("lengths").to_pylist()]
        letters = b"".join(pa.decompress(x, int(n.sum()), "zstd", asbytes=True) if n.any() else b"" for x, n in zip(bucket.column("letters").to_pylist(), lengths, strict=True))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths), dtype=np.int64)])
        words = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
        value = pa.array(made[0](words.dictionary.to_pylist()), pa.list_(pa.int32())).take(words.indices)
        cuts = np.cumsum([0, *map(len, lengths)])
        parts = [value.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.table({
            "block": bucket.column("block"),
            "bucket": bucket.column("bucket"),
            "sizes": [pack_ints(np.diff(x.offsets.to_numpy())) for x in parts],
            "value": [pack_ints(x.flatten().to_numpy()) for x in parts],
        })

    words = blocks.select("block", F.inline("words"))
    return words.groupBy("bucket").applyInArrow(evaluate, "block long, bucket int, sizes binary, value binary")


def assemble(blocks: DataFrame, values: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """One row per text, made by `finish` from a block and the values of its words.

    finish(block, numbers, counts, ends, values) gets the block's lists, the texts' word
    numbers, their counts, where each word's values end in `values`, and those values,
    and returns an Arrow table.
    """

    def join(own: pa.Table, found: pa.Table) -> pa.Table:
        block = {k: own.column(k)[0] for k in ("doc_ids", "n_bytes", "lengths")}
        numbers, counts, order = (unpack_ints(own.column(k)[0].as_py()) for k in ("numbers", "counts", "word_order"))
        found = found.sort_by("bucket")
        sizes = np.concatenate([order[:0], *map(unpack_ints, found.column("sizes").to_pylist())])
        flat = np.concatenate([order[:0], *map(unpack_ints, found.column("value").to_pylist())])
        by_number = np.empty_like(order)
        by_number[order] = np.arange(len(order), dtype=order.dtype)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat).take(pa.array(by_number))
        return finish(block, numbers, counts, lists.offsets.to_numpy(), lists.flatten().to_numpy())

    return blocks.drop("words").groupBy("block").cogroup(values.groupBy("block")).applyInArrow(join, schema)
