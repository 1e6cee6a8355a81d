"""Token counts of whole texts under a subword vocabulary, without making the tokens' ids.

Pieces are counted once per distinct pre-token of the corpus; a text's count is the sum
over its pre-token frequencies.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.pretokens import SPLIT_PATTERN, assemble, evaluate_words, split_texts
from dimtrail.llm.tables import stored_by


def count_tokens(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of documents(doc_id, text).

    `tokenizer_json` is the text of a `tokenizers` file with byte-level BPE. Strings of
    its added tokens inside a text count as those tokens; no begin or end tokens are
    added. A NULL or empty text has 0 bytes and 0 tokens; repeated rows and ids keep a
    row each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def splitter() -> Callable[[str], list[str]]:
        added = [token.content for token in _tokenizer(shared.value).get_added_tokens_decoder().values()]
        words = regex.compile(SPLIT_PATTERN).findall
        cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

        def split(text: str) -> list[str]:
            if not any(token in text for token in added):
                return words(text)
            parts = cut.split(text)
            return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else words(part))]

        return split

    def evaluator() -> Callable[[list[str]], list[list[int]]]:
        tokenizer = _tokenizer(shared.value)
        return lambda words: [[len(x)] for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def finish(block: dict, numbers: np.ndarray, counts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> pa.Table:
        lengths = block["lengths"].values.to_numpy()
        sums = np.concatenate([[0], np.cumsum(values[numbers].astype(np.int64) * counts)])
        last = np.cumsum(lengths, dtype=np.int64)
        return pa.table({"doc_id": block["doc_ids"].values, "n_bytes": block["n_bytes"].values, "n_tokens": sums[last] - sums[last - lengths]})

    blocks = stored_by(split_texts(documents, splitter, positions=False), "token_counts", "block")
    return assemble(blocks, evaluate_words(blocks, evaluator), finish, "doc_id long, n_bytes long, n_tokens long")


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of `limit` tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
