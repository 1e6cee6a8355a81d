"""Byte-level BPE encoding of a corpus and the way back.

Encoding sends the corpus's distinct words through one shuffle, encodes each once, and
joins the ids back to the words' positions. Decoding looks ids up in the vocabulary's
table of token bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from dimtrail.llm.pretokens import SPLIT_PATTERN, assemble, evaluate_words, split_texts
from dimtrail.llm.tables import stored_by


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ids of a .tiktoken file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids array<int>) for each row of documents(doc_id, text).

    Each match of the split pattern is encoded alone, and no special tokens are used. A
    NULL or empty text has no ids; repeated rows and ids keep a row each; other columns
    are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def splitter() -> Callable[[str], list[str]]:
        return regex.compile(SPLIT_PATTERN).findall

    def evaluator() -> Callable[[list[str]], list[list[int]]]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        return lambda words: list(map(encoding.encode_ordinary, words))

    def finish(block: dict, numbers: np.ndarray, counts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> pa.Table:
        sizes = np.diff(ends)[numbers]
        stops = np.insert(np.cumsum(sizes, dtype=np.int32), 0, 0)
        ids = values[np.repeat(ends[numbers] - stops[:-1], sizes) + np.arange(stops[-1], dtype=np.int32)]
        last = np.concatenate([[0], np.cumsum(block["lengths"].values.to_numpy(), dtype=np.int64)])
        return pa.table({"doc_id": block["doc_ids"].values, "ids": pa.ListArray.from_arrays(stops[last], ids)})

    blocks = stored_by(split_texts(documents, splitter, positions=True), "bpe_words", "block")
    return assemble(blocks, evaluate_words(blocks, evaluator), finish, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`tokens` with its column `ids` (array<int>) joined to the token bytes, as `decoded` (binary).

    No ids or NULL give no bytes; an id outside the vocabulary fails the job. The table
    sent to the executors is as large as the vocabulary, whatever the corpus.
    """
    by_id: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    shared = tokens.sparkSession.sparkContext.broadcast(by_id)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.binary())
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                ids = batch.column("ids").fill_null([]) if batch.column("ids").null_count else batch.column("ids")
                found = table.take(ids.flatten())
                if found.null_count:
                    raise ValueError("an id has no token in this vocabulary")
                ends = ids.offsets.to_numpy()
                offsets = found.buffers()[1] if len(found) else pa.py_buffer(np.zeros(1, np.int32))
                stops = np.frombuffer(offsets, np.int32)[ends - ends[0]]
                decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(stops.tobytes()), found.buffers()[2] if len(found) else pa.py_buffer(b"")])
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    schema = StructType([*tokens.schema, StructField("decoded", BinaryType())])
    return tokens.mapInArrow(look_up, schema)


def encoding_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode `documents`: token count, and digests of the ids and of the decoded bytes."""
    tokens = decode(encode(documents, ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoding_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
