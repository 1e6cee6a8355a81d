"""Fill-in-the-middle training texts: a middle part moves behind the rest of its text.

A text is cut at two borders between units; a unit is a run of letters A-Z or any other
single character. To place the borders, the text is first cut into chunks wherever a
rolling hash of the last bytes says so, which cuts equal passages alike. A task counts
each distinct chunk once and remembers its summary by its content: units, characters and
whether it begins and ends with a letter. Summaries add up to the text's units (a run of
letters across two chunks counts once), and only the chunks that hold a border are looked
into.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.llm.textblocks import SLICE_BYTES, byte_hashes, text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: The hash covers this many bytes; a chunk ends on average after CHUNK_BYTES more.
WINDOW_BYTES, CHUNK_BYTES = 32, 1024
#: Where the hash finds no end, as in one letter repeated, a chunk ends here.
LONGEST_CHUNK = 16 * CHUNK_BYTES
#: A task forgets its chunks when they exceed this size.
REMEMBERED_BYTES = 32 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of some texts end in their joined bytes; characters stay whole.

    Ends depend only on the bytes before them in the same text.
    """
    found = [offsets[1:][np.diff(offsets) > 0]]
    for start in range(0, len(data), SLICE_BYTES):
        part = data[max(0, start - WINDOW_BYTES) : start + SLICE_BYTES]
        at = np.arange(WINDOW_BYTES, len(part))
        ends = at[byte_hashes(part)(at - WINDOW_BYTES, at) % np.uint64(CHUNK_BYTES) == 0]
        ends = ends[(part[ends] & 0xC0) != 0x80] + max(0, start - WINDOW_BYTES)
        inside = offsets[np.searchsorted(offsets, ends, side="right") - 1]
        found.append(ends[ends - inside >= WINDOW_BYTES])
    ends = np.unique(np.concatenate(found))
    more = []
    for i in np.flatnonzero(np.diff(ends, prepend=0) > LONGEST_CHUNK):
        at = int(ends[i - 1]) if i else 0
        while ends[i] - at > LONGEST_CHUNK:
            at += LONGEST_CHUNK
            while data[at] & 0xC0 == 0x80:
                at -= 1
            more.append(at)
    return np.union1d(ends, np.array(more, ends.dtype))


def unit_starts(chunk: np.ndarray) -> np.ndarray:
    """Where the units of a chunk start."""
    letter = _LETTER[chunk]
    inside = (chunk & 0xC0) == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


class ChunkSummaries:
    """(units, characters, begins with a letter, ends with a letter) of chunks, by content."""

    def __init__(self) -> None:
        self._known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self._size = 0

    def __call__(self, content: bytes) -> tuple[int, int, bool, bool]:
        summary = self._known.get(content)
        if summary is None:
            if self._size > REMEMBERED_BYTES:
                self._known.clear()
                self._size = 0
            chunk = np.frombuffer(content, np.uint8)
            characters = int(np.count_nonzero((chunk & 0xC0) != 0x80))
            summary = (len(unit_starts(chunk)), characters, bool(_LETTER[chunk[0]]), bool(_LETTER[chunk[-1]]))
            self._known[content] = summary
            self._size += len(content) + 200
        return summary


class _Texts:
    """Units and borders of a slice of texts, from the summaries of their chunks."""

    def __init__(self, texts: pa.Array, summaries: ChunkSummaries):
        self.data, self.offsets = text_bytes(texts)
        self.ends = chunk_ends(self.data, self.offsets)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)[: len(self.ends)]
        raw = self.data.tobytes()
        found = np.array([summaries(raw[a:b]) for a, b in zip(self.starts.tolist(), self.ends.tolist(), strict=True)], np.int64).reshape(-1, 4)
        units, characters, begins, ends = found.T
        self.joined = np.zeros(len(units), np.int64)  # 1: goes on with the last letters of the chunk before
        self.joined[1:] = begins[1:] & ends[:-1] & ~np.isin(self.starts[1:], self.offsets)
        self.units = np.concatenate([[0], np.cumsum(units - self.joined)])
        self.characters = np.concatenate([[0], np.cumsum(characters)])
        self.first = np.searchsorted(self.starts, self.offsets)
        self.raw = raw

    def count(self) -> np.ndarray:
        return np.diff(self.units[self.first])

    def border(self, row: int, units: int) -> tuple[int, int]:
        """The byte position after so many units of a text, and the characters before it."""
        first, last = self.first[row], self.first[row + 1]
        wanted = self.units[first] + units
        if wanted == self.units[last]:
            return int(self.offsets[row + 1]), int(self.characters[last] - self.characters[first])
        chunk = int(np.searchsorted(self.units, wanted, side="right")) - 1
        content = self.data[self.starts[chunk] : self.ends[chunk]]
        at = int(unit_starts(content)[wanted - self.units[chunk] + self.joined[chunk]])
        before = np.count_nonzero((content[:at] & 0xC0) != 0x80)
        return int(self.starts[chunk]) + at, int(self.characters[chunk] - self.characters[first] + before)


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for each row of documents(doc_id, text).

    `n` is the text's number of units. `output` is, by `form`,

    * psm: <P> prefix <S> suffix <M> middle
    * spm: <S> suffix <P> prefix <M> middle
    * plain: the text as it is, for `plain_percent` of the texts, empty texts, and texts that
      hold one of the three marks already; the numbers of characters are then NULL.

    `suffix_first_percent` of the others are spm. Form and borders follow from `seed` and
    doc_id, so reruns agree. A NULL text is empty, repeated rows stay, other columns are
    ignored.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ChunkSummaries()
        for part in text_slices(batches):
            texts = _Texts(part.column("text"), summaries)
            counts = texts.count().tolist()
            offsets = texts.offsets.tolist()
            forms, prefixes, middles, outputs = [], [], [], []
            draws = (part.column(c).to_pylist() for c in ("draw_1", "draw_2", "form"))
            for row, (one, other, form) in enumerate(zip(*draws, strict=True)):
                text = texts.raw[offsets[row] : offsets[row + 1]]
                if not text or form == "plain" or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    form, before, inside, output = "plain", None, None, text
                else:
                    cuts = sorted((one % (counts[row] + 1), other % (counts[row] + 1)))
                    (a, before), (b, both) = (texts.border(row, cut) for cut in cuts)
                    inside = both - before
                    prefix, middle, suffix = texts.raw[offsets[row] : a], texts.raw[a:b], texts.raw[b : offsets[row + 1]]
                    parts = (PREFIX, prefix, SUFFIX, suffix) if form == "psm" else (SUFFIX, suffix, PREFIX, prefix)
                    output = b"".join(x if isinstance(x, bytes) else x.encode() for x in (*parts, MIDDLE, middle))
                forms.append(form)
                prefixes.append(before)
                middles.append(inside)
                outputs.append(output)
            columns = {
                "doc_id": part.column("doc_id"),
                "n": pa.array(counts, pa.int64()),
                "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(prefixes, pa.int64()),
                "middle_chars": pa.array(middles, pa.int64()),
                "output": pa.array(outputs, pa.binary()).cast(pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, other, plain, order = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    form = F.when(plain % 100 >= 100 - plain_percent, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    drawn = documents.select(F.col("doc_id").cast("long"), "text", one.alias("draw_1"), other.alias("draw_2"), form.alias("form"))
    return drawn.mapInArrow(transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that `fill_in_middle` made this output of.

    A transformed text holds none of the marks itself, so each is found where it was put.
    """
    marks = F.when(F.col(form) == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    body = F.expr(f"substring({output}, {len(PREFIX) + 1})")
    first = F.call_function("substring_index", body, marks, F.lit(1))
    rest = F.substring(body, F.length(first) + len(PREFIX) + 1, F.length(body))
    second = F.substring_index(rest, MIDDLE, 1)
    middle = F.substring(rest, F.length(second) + len(MIDDLE) + 1, F.length(rest))
    return (
        F.when(F.col(form) == "psm", F.concat(first, middle, second))
        .when(F.col(form) == "spm", F.concat(second, middle, first))
        .otherwise(F.col(output))
    )


def document_transformations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transform every document; the digests show that each output leads back to its text."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
