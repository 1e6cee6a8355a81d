"""Remove long word sequences that an earlier document already has.

Recompression finds them. Rounds over each text name runs of one symbol, then pairs of
neighbouring symbols, as one new symbol whose name follows from its parts alone, so equal
passages get equal symbols inside, in every document. Symbols that two documents share
reveal where repeats can lie; there, windows of words are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.tables import stored
from dimtrail.llm.textblocks import RangeHashes, Words, mix, text_slices

#: Words that must repeat in a row.
WINDOW_WORDS = 13
#: Rounds of naming; later symbols rarely fit into a window.
ROUNDS = 4
#: Symbols of fewer words are too common to tell repeats from ordinary text.
SYMBOL_WORDS = 3

_U64 = np.uint64


def named_symbols(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names and first words of the symbols of SYMBOL_WORDS words or more, and the range of
    words on which each depends.

    A run gets the name of its symbol, so a window that sees only part of it sees the same
    name. A pair forms where a left-hand symbol meets a right-hand one, which the names
    decide. A symbol that stays single also depends on the one that it might have joined;
    the end of a text counts as a word there. `first` are the texts' first words; symbols
    don't cross texts.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    name, start = words, np.arange(len(words))
    size = np.ones(len(words), np.int64)
    least, most = start, start + 1
    found = []
    for level in range(ROUNDS):
        if len(name) < 2:
            break
        head = np.ones(len(name), bool)
        head[1:] = (name[1:] != name[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(head)
        # What joins a run from the left needs only its first symbol, and from the right its last.
        least, most = least[np.append(at[1:], len(name)) - 1], most[at]
        name, start, row, size = name[at], start[at], row[at], size[at]

        left = mix(name + _U64(level + 1)) >> _U64(63) == 0
        pair = np.append(left[:-1] & ~left[1:] & (row[1:] == row[:-1]), False)
        second = np.insert(pair[:-1], 0, False)
        single = ~pair & ~second
        before, after = _beside(least, most, row, first)
        least, most = np.where(single & ~left, np.minimum(least, before), least), np.where(single & left, np.maximum(most, after), most)
        k = np.flatnonzero(pair)
        name = name.copy()
        name[k], size[k], most[k] = mix(name[k] * _U64(3) + mix(name[k + 1])), size[k] + size[k + 1], most[k + 1]
        found.append((name[k], start[k], least[k], most[k], size[k]))
        name, start, row, least, most, size = (x[~second] for x in (name, start, row, least, most, size))
    if not found:
        return words[:0], start[:0], start[:0], start[:0]
    name, start, least, most, size = (np.concatenate(x) for x in zip(*found, strict=True))
    fits = (size >= SYMBOL_WORDS) & (most - least <= WINDOW_WORDS)
    return name[fits], start[fits], least[fits], most[fits]


def _beside(least: np.ndarray, most: np.ndarray, row: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words begin on which the symbol before each depends, and end for the one after."""
    same = row[1:] == row[:-1]
    before, after = first[row] - 1, first[row + 1] + 1
    before[1:], after[:-1] = np.where(same, least[:-1], before[1:]), np.where(same, most[1:], after[:-1])
    return before, after


class _Text:
    """The words and windows of some texts, and the symbols that stand for the windows."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.hashes = self.words.hashes()
        self.first = self.words.first
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.window = np.arange(len(self.row)) + WINDOW_WORDS <= self.first[1:][self.row]
        self.ranges = RangeHashes(self.hashes)

    def windows(self, at: np.ndarray) -> np.ndarray:
        return self.ranges(at, at + WINDOW_WORDS)

    def symbols(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Names, and the first and last window (exclusive) that each stands for.

        A window without a symbol of its own stands for itself.
        """
        name, start, least, most = named_symbols(self.hashes, self.first)
        row = self.row[start]
        begin, stop = np.maximum(most - WINDOW_WORDS, self.first[row]), np.minimum(least, self.first[row + 1] - WINDOW_WORDS) + 1
        real = stop > begin
        name, begin, stop = name[real], begin[real], stop[real]
        alone = np.flatnonzero(self.window & ~covered(len(self.row), begin, stop))
        return np.concatenate([name, self.windows(alone)]), np.concatenate([begin, alone]), np.concatenate([stop, alone + 1])


def covered(n: int, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the ranges."""
    return np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(stop, minlength=n + 1))[:n] > 0


def distinct_keys(row: np.ndarray, key: np.ndarray, doc_ids: pa.Array) -> pa.RecordBatch:
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64)), doc_ids.take(pa.array(row[new]))], ["key", "doc_id"])


def shared_keys(keys: DataFrame, name: str, first_too: bool) -> DataFrame:
    """(doc_id, keys) of the keys that a smaller doc_id has too; with `first_too`, also of that one.

    Rows of a key lie together, by doc_id, and pass in a stream; a document has a key once.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, while it isn't known whether its key repeats
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held[0], batch]).combine_chunks().to_batches()[0]
            if not batch.num_rows:
                continue
            key, doc = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
            head = np.ones(len(key), bool)
            head[1:] = key[1:] != key[:-1]
            first = np.maximum.accumulate(np.where(head, np.arange(len(key)), 0))
            smallest = doc[first]
            if held is not None and held[1] is not None:
                smallest = np.where(first == 0, held[1], smallest)
            later = doc > smallest
            take = later.copy()
            if first_too:
                take[:-1] |= (key[1:] == key[:-1]) & later[1:] & (doc[:-1] == smallest[:-1])
            if held is not None and held[2]:
                take[0] = False  # already given out
            yield batch.filter(pa.array(take))
            held = (batch.slice(len(key) - 1), smallest[-1], bool(take[-1]) or (held is not None and held[2] and len(key) == 1))

    rows = keys.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(repeated, "key long, doc_id long")
    return stored(rows.groupBy("doc_id").agg(F.collect_list("key").alias("keys")), name)


def listed_keys(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every element of a list column; NULL lists are empty."""
    keys = keys.fill_null([]) if keys.null_count else keys
    return np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy()), keys.flatten().to_numpy().view(_U64)


def among(row: np.ndarray, key: np.ndarray, listed_row: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which (row, key) pairs are listed."""
    salt = lambda r, k: mix(k + mix(r.astype(_U64) + _U64(1)))
    return np.isin(salt(row, key), salt(listed_row, listed))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of documents(doc_id, text).

    A word goes when a window of 13 words around it also starts in a document with a smaller
    doc_id; `kept` is what stays, joined by single blanks. Windows are judged on the texts as
    they came. NULL, empty and blank texts have no words; repeats within one document, also
    on repeated rows of it, stay; other columns are ignored.
    """
    documents = documents.select("doc_id", "text")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text = _Text(part.column("text"))
            names, begin, _ = text.symbols()
            yield distinct_keys(text.row[begin], names, part.column("doc_id"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text = _Text(part.column("text"))
            names, begin, stop = text.symbols()
            hit = among(text.row[begin], names, *listed_keys(part.column("keys")))
            at = np.flatnonzero(covered(len(text.row), begin[hit], stop[hit]))
            yield distinct_keys(text.row[at], text.windows(at), part.column("doc_id"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text = _Text(part.column("text"))
            at = np.flatnonzero(text.window)
            at = at[among(text.row[at], text.windows(at), *listed_keys(part.column("keys")))]
            gone = covered(len(text.row), at, at + WINDOW_WORDS)
            data, starts, ends = text.words.data.tobytes(), text.words.starts, text.words.ends
            kept = []
            for a, b in zip(text.first[:-1], text.first[1:], strict=True):
                stay = a + np.flatnonzero(~gone[a:b])
                kept.append(b" ".join([data[x:y] for x, y in zip(starts[stay].tolist(), ends[stay].tolist(), strict=True)]).decode())
            removed = np.bincount(text.row[gone], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(text.first)), pa.array(removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"]
            )

    symbols = shared_keys(documents.mapInArrow(name, "key long, doc_id long"), "shared_symbols", first_too=True)
    windows = shared_keys(documents.join(symbols, "doc_id").mapInArrow(candidates, "key long, doc_id long"), "repeated_windows", first_too=False)
    return documents.join(windows, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document before and after removing repeats, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
