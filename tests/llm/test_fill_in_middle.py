"""Fill-in-the-middle texts against a plain walk through each text."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa

from dimtrail.llm import fill_in_middle as fim


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


# Texts made up for this test.
ODD = [None, "", "a", "é", "\n", "<P>", "x <S", "S> y", "abc<M>def", "Ünïcode 漢字 😀 text", "a" * 60_000, "é" * 40_000, " " * 40_000]


def test_transformed_texts(spark):
    rng = np.random.default_rng(5)
    words = ["alpha", "Beta", "3", "é", "漢字", "😀", " ", "\n", ".", "<", ">", "S", "P"]
    long_ones = ["".join(rng.choice(words, n)) for n in (5, 50, 3_000, 30_000)]
    texts = ODD + long_ones + [long_ones[2] + long_ones[3], "x" + long_ones[3] + "é"]
    rows = [(i, text, "clash") for i, text in enumerate(texts * 6)] + [(1, None, None), (1, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fim.fill_in_middle(documents).withColumn("back", fim.restored())
    got = sorted((tuple(row) for row in made.collect()), key=str)
    assert got == sorted(((i, *expected(i, text), text or "") for i, text, _ in rows), key=str)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_passages_have_equal_chunks():
    rng = np.random.default_rng(1)
    passage = rng.integers(97, 123, 40_000).astype(np.uint8).tobytes().decode()
    data = pa.array([passage, "something else before it " + passage])
    whole, offsets = fim.text_bytes(data)
    ends = fim.chunk_ends(whole, offsets)
    chunks = [whole[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    assert b"".join(chunks) == whole.tobytes() and len(chunks) > 40
    assert len(set(chunks)) <= len(chunks) / 2 + 2
