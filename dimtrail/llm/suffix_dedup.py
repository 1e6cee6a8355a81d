"""Remove byte strings that occur earlier in the corpus, with suffix arrays.

Each window of 100 bytes is represented by the smallest hash among its 48-byte pieces. Only
where that piece occurs again can the window repeat. The surroundings of such pieces are
brought together by piece, equal ones are settled at once, and a suffix array of the
different ones puts equal windows side by side. A piece with very many surroundings is made
longer until few share it, so no task gets all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.substring_dedup import among, covered, distinct_keys, listed_keys, shared_keys
from dimtrail.llm.tables import stored
from dimtrail.llm.textblocks import byte_hashes, text_bytes, text_slices

WINDOW_BYTES = 100
PIECE_BYTES = 48

#: A piece with more different surroundings is told apart by more bytes first.
GROUP_CONTEXTS = 32
#: Groups whose suffixes a task sorts at once, at most 10 MB.
GROUPS_AT_ONCE = 2048

_HALF = np.uint64(32)


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of each text in order, by linear grouping.

    `data` holds the texts' bytes end to end, `offsets` their borders in it. Suffixes are
    grouped by a prefix, at first their first byte. Groups are taken from the highest down;
    each lengthens the prefix of the nearest suffix before its members that is in a lower
    group. In the end the prefixes are the suffixes' longest Lyndon prefixes, and what follows
    a prefix is a smaller suffix, whose place is known by then.

    Each step takes one group, and later one suffix, of every text, so many short texts are
    sorted in about the time of the longest.
    """
    n, sizes = len(data), np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(n) + row + 1  # a place before each text belongs to group 0, which is never taken
    codes, inverse = np.unique(row * 256 + data, return_inverse=True)
    made, logged = len(codes) + 1, n
    group, step, before = (np.zeros(n + len(sizes) + 1, np.int64) for _ in range(3))
    first, count, length, below, above = (np.zeros(made + n, np.int64) for _ in range(5))
    group[place] = inverse + 1
    members = np.zeros(2 * n, np.int64)  # each group's, one group after the other; some have moved on since
    members[:n] = place[np.argsort(inverse, kind="stable")]
    count[1:made] = np.bincount(inverse, minlength=len(codes))
    first[1:made] = np.cumsum(count[1:made]) - count[1:made]
    length[0], length[1:made] = -1, 1
    same = codes[1:] // 256 == codes[:-1] // 256
    below[2:made], above[1 : made - 1] = np.where(same, np.arange(1, made - 1), 0), np.where(same, np.arange(2, made), 0)

    current, steps = np.flatnonzero(above[:made] == 0)[1:], 0
    while len(current):
        steps += 1
        counts = count[current]
        own = np.repeat(current, counts)
        i = members[np.arange(len(own)) + np.repeat(first[current] - np.cumsum(counts) + counts, counts)]
        mine = group[i] == own
        i, own = i[mine], own[mine]
        step[i] = steps
        before[i] = i - 1
        higher = i[step[i - 1] > 0]
        while len(higher):
            before[higher] = before[before[higher]]
            higher = higher[step[before[higher]] > 0]
        j, at, times = np.unique(before[i], return_index=True, return_counts=True)
        old, more = group[j], times * length[own[at]]
        order = np.lexsort((times, old))
        order = order[np.searchsorted(old[order], 1) :]
        if len(order):
            j, old, times, more = j[order], old[order], times[order], more[order]
            head = _changes(old, times)
            at = np.flatnonzero(head)
            new, old = made + np.arange(len(at)), old[at]
            members[logged : logged + len(j)] = j
            first[new], count[new], length[new] = logged + at, np.diff(at, append=len(j)), length[old] + more[at]
            group[j] = made - 1 + np.cumsum(head)
            # New groups go right above their old one, those repeated most on top.
            lowest = _changes(old)
            highest = np.append(lowest[1:], True)
            high = above[old]
            below[new], above[new] = np.where(lowest, old, new - 1), np.where(highest, high, new + 1)
            above[old[lowest]], below[high[highest]] = new[lowest], new[highest]
            made, logged = made + len(at), logged + len(j)
        current = below[current]
        current = current[current > 0]

    by_group = group[place[np.lexsort((-step[place], row))]]
    heads = np.flatnonzero(_changes(by_group))
    free = first
    free[by_group[heads]] = heads
    found = np.zeros(n, np.int64)

    def follow(i: np.ndarray) -> None:
        j = i - 1
        while len(j):
            whole = j + length[group[j]] == i
            i, j = i[whole], j[whole]
            own = group[j]
            found[free[own]] = j
            free[own] += 1
            j = before[j]

    follow((offsets[1:] + np.arange(len(sizes)) + 1)[sizes > 0])
    longest = np.argsort(-sizes, kind="stable")
    starts, left = offsets[:-1][longest], np.searchsorted(-sizes[longest], -np.arange(sizes.max(initial=0)))
    for k, texts in enumerate(left.tolist()):
        follow(found[starts[:texts] + k])
    return found - row - 1


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in columns], 0)
    return new


class _Pieces:
    """Runs of windows represented by the same piece: row, first byte, end, hashes."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        windows = max(0, len(self.data) - WINDOW_BYTES + 1)
        at = np.arange(windows)
        hashes = byte_hashes(self.data)
        row = np.searchsorted(self.offsets, at, side="right") - 1
        if windows:
            piece = np.arange(len(self.data) - PIECE_BYTES + 1)
            keys = hashes(piece, piece + PIECE_BYTES)
            # The place in the low bits picks the leftmost of equal pieces.
            least = _sliding_least(keys >> _HALF << _HALF | piece.astype(np.uint64), WINDOW_BYTES - PIECE_BYTES + 1)
            place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        else:
            place, keys = at, np.zeros(0, np.uint64)
        whole = at + WINDOW_BYTES <= self.offsets[row + 1]
        at, row, place = at[whole], row[whole], place[whole]
        head = np.ones(len(at), bool)
        head[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(head)
        self.row, self.key, self.start, self.place = row[first], keys[place[first]], at[first], place[first]
        self.end = (at[np.append(first[1:], len(at)) - 1] if len(at) else at) + WINDOW_BYTES
        self.context = hashes(self.start, self.end)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, 1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(back[:n], onward[width - 1 :][:n])


def _repeats(groups: pa.Array) -> pa.RecordBatch:
    """(doc_id, begin, end) of the windows that also start at an earlier place of their group.

    Each group is a list of surroundings (doc_id, start, bytes), sorted as one text.
    """
    contexts = groups.flatten()
    data, ends = text_bytes(contexts.field("bytes"))
    doc_ids, starts = (contexts.field(c).to_numpy() for c in ("doc_id", "start"))
    borders = np.concatenate([[0], np.cumsum(groups.value_lengths().to_numpy())])
    order = suffix_arrays(data, ends[borders])
    context = np.searchsorted(ends, order, side="right") - 1
    whole = order + WINDOW_BYTES <= ends[context + 1]
    order, context = order[whole], context[whole]
    new = np.ones(len(order), bool)
    if len(order):
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW_BYTES)
        for a in range(1, len(order), 1 << 16):
            at = order[a - 1 : a + (1 << 16)]
            new[a : a + (1 << 16)] = (windows[at[1:]] != windows[at[:-1]]).any(1)
    group = np.searchsorted(borders, context, side="right")
    new[1:] |= group[1:] != group[:-1]
    equal = np.cumsum(new)
    doc_id, begin = doc_ids[context], starts[context] + order - ends[context]
    by_place = np.lexsort((begin, doc_id, equal))
    later = by_place[~_changes(equal[by_place])]
    return pa.RecordBatch.from_arrays([pa.array(doc_id[later]), pa.array(begin[later]), pa.array(begin[later] + WINDOW_BYTES)], ["doc_id", "begin", "end"])


def _split(surroundings: DataFrame) -> DataFrame:
    """Surroundings of a common piece, told apart by a longer one.

    A window holds at least half of the bytes that the piece lacks of a window before it, or
    the other half behind it. Windows of the first kind go by the piece with the bytes before
    it, the others by the piece with the bytes behind it. So equal windows stay together.
    """
    half = F.ceil((WINDOW_BYTES - F.col("piece")) / 2).cast("int")
    sized = surroundings.withColumn("edge", F.col("at") - half).withColumn("last", F.length("bytes") - WINDOW_BYTES)
    begin = F.greatest(F.lit(0), F.col("edge") + 1)
    before = sized.where("edge >= 0").select(
        "key", "doc_id", "start", F.col("edge").alias("at"), (F.col("piece") + half).alias("piece"),
        F.substring("bytes", F.lit(1), F.least("edge", "last") + WINDOW_BYTES).alias("bytes"), F.lit(0).alias("side"),
    )
    behind = sized.where("last > edge").select(
        "key", "doc_id", (F.col("start") + begin).alias("start"), (F.col("at") - begin).alias("at"), (WINDOW_BYTES + 1 - half).alias("piece"),
        F.substring("bytes", begin + 1, F.length("bytes")).alias("bytes"), F.lit(1).alias("side"),
    )
    parts = before.unionByName(behind)
    longer = F.xxhash64("key", "side", F.substring("bytes", F.col("at") + 1, F.col("piece")))
    return parts.select(longer.alias("key"), F.xxhash64("bytes").alias("context"), "doc_id", "start", "at", "piece", "bytes")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of documents(doc_id, text).

    A byte goes when a string of 100 bytes around it also starts earlier: in a document with
    a smaller doc_id, or further up in the same one. `kept` (binary) is what stays, n_spans
    counts the gaps. Strings are judged on the texts as they came and never cross texts. NULL
    and empty texts have no bytes; doc_id must be unique; other columns are ignored.
    """
    documents = documents.select("doc_id", "text")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            pieces = _Pieces(part.column("text"))
            yield distinct_keys(pieces.row, pieces.key, part.column("doc_id"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            pieces = _Pieces(part.column("text"))
            pair = np.unique(np.stack([pieces.row.astype(np.uint64), pieces.key], 1), axis=0, return_inverse=True, return_counts=True)
            hit = np.flatnonzero((pair[2][pair[1].reshape(-1)] > 1) | among(pieces.row, pieces.key, *listed_keys(part.column("keys"))))
            data = pieces.data.tobytes()
            text = [data[a:b] for a, b in zip(pieces.start[hit].tolist(), pieces.end[hit].tolist(), strict=True)]
            row = pieces.row[hit]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pieces.key[hit].view(np.int64)), pa.array(pieces.context[hit].view(np.int64)), part.column("doc_id").take(pa.array(row)), pa.array(pieces.start[hit] - pieces.offsets[row]), pa.array((pieces.place - pieces.start)[hit].astype(np.int32)), pa.array(text, pa.binary())],
                ["key", "context", "doc_id", "start", "at", "bytes"],
            )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GROUPS_AT_ONCE):
                yield _repeats(batch.column("contexts").slice(start, GROUPS_AT_ONCE))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            ranges = part.column("ranges").fill_null([]) if part.column("ranges").null_count else part.column("ranges")
            shift = np.repeat(offsets[:-1], ranges.value_lengths().to_numpy())
            begin, end = (ranges.flatten().field(c).to_numpy() + shift for c in ("begin", "end"))
            gone = covered(len(data), begin, end)
            row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1] | (row[1:] != row[:-1])
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            counts = [pa.array(np.bincount(row[x], minlength=part.num_rows)) for x in (gone, opens)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), *counts, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    keys = shared_keys(documents.mapInArrow(name, "key long, doc_id long"), "shared_pieces", first_too=True)
    spots = documents.join(keys, "doc_id", "left").mapInArrow(surroundings, "key long, context long, doc_id long, start long, at int, bytes binary")
    spots = stored(spots.withColumn("piece", F.lit(PIECE_BYTES)), "piece_surroundings")
    all_spots, all_firsts = [], []
    while not all_spots or not spots.isEmpty():
        firsts = spots.groupBy("key", "context").agg(F.min(F.struct("doc_id", "start", "at", "piece", "bytes")).alias("first"))
        firsts = stored(firsts.select("key", "context", "first.*"), "first_surroundings")
        all_spots.append(spots)
        all_firsts.append(firsts)
        large = firsts.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_CONTEXTS)
        spots = stored(_split(firsts.join(large, "key")), "split_surroundings")
    spots, firsts = (reduce(DataFrame.unionByName, x) for x in (all_spots, all_firsts))
    copies = spots.select("key", "context", "doc_id", F.col("start").alias("begin"), (F.col("start") + F.length("bytes")).alias("end"))
    copies = copies.join(firsts.select("key", "context", F.col("doc_id").alias("first_doc"), F.col("start").alias("first_start")), ["key", "context"])
    copies = copies.where("doc_id != first_doc or begin != first_start").select("doc_id", "begin", "end")
    several = firsts.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n").between(2, GROUP_CONTEXTS))
    groups = firsts.join(several, "key").groupBy("key").agg(F.collect_list(F.struct("doc_id", "start", "bytes")).alias("contexts"))
    ranges = copies.unionByName(groups.select("contexts").mapInArrow(sort, "doc_id long, begin long, end long"))
    ranges = stored(ranges.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")), "repeated_ranges")
    return documents.join(ranges, "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts of every document before and after removing repeats, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
