"""The text operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from dimtrail.llm import (
    byte_bpe, decontamination, embedding_dedup, licenses, minhash, personal_data, substring_dedup, suffix_dedup, token_counts, toxicity,
)

SCHEMA = "doc_id long, text string, keys string, words string, severity string"


def _documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "k", None, "s") for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages, edits, repeats, NULL, empty and blank ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(40))
    base = [word() for _ in range(80)]
    edited = [*base[:30], "Other", *base[31:]]
    return [
        None, "", " \n\t ", "one", "One", "ab " * 200, "ab " * 90 + "c", " ".join(base), " ".join(edited), " ".join(base), " ".join(base).upper(),
        *(" ".join(word() for _ in range(rng.randint(1, 50))) + f" {passage} " + word() for _ in range(6)), passage, "é" * 150 + "x", "y" + "é" * 150,
        " ".join(word() for _ in range(30_000)),
    ]


def _rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates(spark, texts):
    found = _rows(minhash.near_duplicates(_documents(spark, texts)))
    lower = [[w.lower() for w in _words(t)] for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in lower]
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), c) for s, c in zip(sets, component, strict=True)]


def test_near_duplicates_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 4)
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(400)]
    chain = [" ".join(words[3 * i : 3 * i + 60]) for i in range(40)]  # only near neighbours are similar
    passage = " ".join(words[200:245])
    apart = [f"{passage} {' '.join(rng.choice(words) + str(i) for _ in range(18))}" for i in range(40)]  # about 0.5 similar
    rows = [text for pair in zip(chain, apart, strict=True) for text in pair]
    found = _rows(minhash.near_duplicates(_documents(spark, rows)))
    assert [found[i].component_id for i in range(80)] == [i if i % 2 else 0 for i in range(80)]


def test_very_short_near_duplicates(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(8))
    short = [" ".join(word() for _ in range(7)) for _ in range(12_000)]
    found = minhash.near_duplicates(_documents(spark, [x for text in short for x in (text, f"{text} {word()}")]))
    assert found.where("component_id != doc_id - doc_id % 2").count() == 0


def test_repeated_word_windows(spark, texts):
    found, seen = _rows(substring_dedup.remove_repeats(_documents(spark, texts))), set()
    for i, text in enumerate(texts):
        words, gone = _words(text), set()
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        for k, window in enumerate(windows):
            if window in seen:
                gone.update(range(k, k + 13))
        seen.update(windows)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


@pytest.mark.parametrize("contexts", [32, 1])
def test_repeated_byte_strings(spark, texts, monkeypatch, contexts):
    monkeypatch.setattr(suffix_dedup, "GROUP_CONTEXTS", contexts)
    found, seen = _rows(suffix_dedup.remove_repeats(_documents(spark, texts))), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            gone[k : k + 100] |= data[k : k + 100] in seen
            seen.add(data[k : k + 100])
        spans = np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
        assert (found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (gone.sum(), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))


def test_suffix_arrays():
    rng = random.Random(1)
    for _ in range(100):
        texts = [bytes(rng.choice(b"abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(0, 9))]
        offsets = np.cumsum([0, *map(len, texts)])
        found = suffix_dedup.suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets)
        expected = [start + i for text, start in zip(texts, offsets.tolist()) for i in sorted(range(len(text)), key=lambda i: text[i:])]
        assert found.tolist() == expected


def test_tokens(spark, texts):
    import tiktoken
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [*texts, "a<|endoftext|> b", "it's  12\n\n x"]
    documents = _documents(spark, texts)
    path = os.path.join(folder, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counts = _rows(token_counts.count_tokens(documents, file.read()))
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokens = _rows(byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks))
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert counts[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (tokens[i].ids, bytes(tokens[i].decoded)) == (encoding.encode_ordinary(text or ""), (text or "").encode())


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c_d@e.fx", "at 10.0.0.1 or 1.2.3.999", "4111 1111 1111 1111", "+1 (017) 555-7713", None, "", "7" * 50_000]
    rows = _rows(personal_data.find_personal_data(_documents(spark, texts)))
    assert [[(s.kind, s.start, s.end) for s in rows[i].spans] for i in range(len(texts))] == [
        [("email", 0, 5), ("email", 5, 12)], [("ip", 3, 11)], [("card", 0, 19)], [("phone", 0, 17)], [], [], [],
    ]
    clean = _rows(personal_data.redact(personal_data.find_personal_data(_documents(spark, texts))))
    assert clean[1].text == "at [IP] or 1.2.3.999" and clean[1].words is None


def test_personal_data_is_found_without_python_workers(spark, texts, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("Python on the executors")

    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(1)), name, refuse)
    assert personal_data.find_personal_data(_documents(spark, [*texts, "a@mail.example"])).count() == len(texts) + 1


def test_word_that_gives_an_address_away(spark):
    # A made-up name that always comes with the same made-up address.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("klmnopqr") for _ in range(6))
    texts = [f"{word()} {word()} Zaphira {word()} z@mail.example {word()}" if i % 20 == 0 else " ".join(word() for _ in range(9)) for i in range(200)]
    found = _rows(personal_data.find_personal_data(_documents(spark, texts)))
    terms = {i: [s.value for s in row.spans if s.kind == "term"] for i, row in found.items()}
    assert terms == {i: ["Zaphira"] if i % 20 == 0 else [] for i in range(200)}


def _terms(spark, texts):
    found = _rows(personal_data.find_personal_data(_documents(spark, texts)))
    return [[s.value for s in found[i].spans if s.kind == "term"] for i in range(len(texts))]


def test_names_count_in_different_texts_only(spark):
    # Made-up signatures: a surname always after the first name, few words before it, and many copies of one letter.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("klmnopqr") for _ in range(6))
    text = lambda n: " ".join(word() for _ in range(n))
    signed = [f"{text(9)} {'abc'[i % 3] * 4} Zaphira Jones z@mail.example" for i in range(30)]
    letter = text(60)
    copies = [f"{letter} {word()} Zaphira Jones z@mail.example y@mail.example" for _ in range(40)]
    others = [f"{text(9)} {'abc'[i % 3] * 4}" for i in range(400)]
    assert _terms(spark, signed + copies + others) == [["Zaphira", "Jones"]] * 70 + [[]] * 400


def test_name_far_from_the_address(spark):
    # Made-up letters: a short name at the top, a made-up number at the end.
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("klmnopqr") for _ in range(6)) for _ in range(n))
    letters = [f"Wu Zaphira\n{text(60)}\n+1 (017) 555-7713" for _ in range(5)]
    assert _terms(spark, letters + [text(60) for _ in range(100)]) == [["Wu", "Zaphira"]] * 5 + [[]] * 100


def test_benchmark_items(spark, texts):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("stuvwxyz") for _ in range(5))
    item = [word() for _ in range(30)]
    reworded = [*item[:10], "new", *item[11:20], "words", *item[21:]]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string")
    inside = [f"{texts[7]} {' '.join(x)} {texts[7]}" for x in (item, reworded)]
    found = decontamination.contaminated(_documents(spark, [*texts, *inside]), benchmark).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(len(texts), 5), (len(texts) + 1, 5)}


def test_benchmark_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_ITEMS", 3)
    rng = random.Random(11)
    items = [" ".join("".join(rng.choice("stuvwxyz") for _ in range(5)) for _ in range(30)) for _ in range(7)]
    # Item 2 has two texts, on both sides of a border between blocks.
    benchmark = spark.createDataFrame([*zip([None, 1, 2, 2, 4, 5, 6], items, strict=True), (1, items[1])], "item_id long, text string")
    found = decontamination.contaminated(_documents(spark, items), benchmark).collect()
    assert sorted((x.doc_id, x.item_id or 0) for x in found) == [(0, 0), (1, 1), (2, 2), (3, 2), (4, 4), (5, 5), (6, 6)]


def test_severity_on_held_out_texts(spark):
    # Made-up words stand for insults.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    text = lambda bad: " ".join([*(word() for _ in range(40)), *(rng.choice(["grumbix", "snarfle"]) for _ in range(3 * bad))])
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int"))
    scored = _rows(toxicity.score(spark.createDataFrame([*rows[300:], (999, None, 0)], "doc_id long, text string, toxic int"), model))
    right = [(row.severity >= toxicity.REJECT_FROM) == bool(row.toxic) for row in scored.values()]
    assert sum(right) >= 0.95 * len(right)


def test_embeddings(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    vectors = [*base, *(base[:20] + 0.05 * rng.standard_normal((20, 16))), base[0], base[0]]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, rows[0][1], None), (94, [None, 1.0], 1)]
    found = _rows(embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")), "vec_id")
    units = np.array([r[1] for r in rows[: len(vectors)]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    linked = (units @ units.T >= 0.98) & (label[:, None] == label)
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(90, 95))
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.array([component[near].min() for near in linked])
    assert [found[i].component_id for i in range(len(vectors))] == component.tolist()


@pytest.mark.parametrize("dims", [1, 2, 3, 8])
def test_embeddings_over_many_blocks(spark, monkeypatch, dims):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(dims)
    vectors = rng.standard_normal((600, dims))
    found = _rows(embedding_dedup.near_duplicates(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")), "vec_id")
    units = vectors.astype(np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.98
    assert [found[i].n_links for i in range(600)] == (linked.sum(1) - 1).tolist()


def test_licenses(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "text"), ("a/b/y.txt", "text\nLicensed under CC BY-NC 4.0."), ("c/z.txt", None)]
    found = _rows(licenses.scan(spark.createDataFrame(files, "path string, text string")), "path")
    assert [(found[p].license, found[p].license_path) for p, _ in files] == [("MIT", "a/LICENSE"), ("MIT", "a/LICENSE"), ("CC-BY-NC-4.0", "a/b/y.txt"), (None, None)]


def test_usual_notices_and_whole_licenses(spark):
    texts = dict(licenses.TEMPLATES)  # the last wording of each, the full text where there is one
    commented = lambda text, sign: "".join(f"{sign} {line}\n" for line in text.splitlines())
    notice = """/* A sorter of parcels.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }
"""
    files = {"c/main.c": (notice, "GPL-3.0")}
    for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Unlicense"):
        files[f"{name}/a.py"] = "import os\n" + commented("Copyright 2020 Some Firm\n" + texts[name], "#") + "print(1)\n", name
        files[f"{name}/a.c"] = f"/*\n{commented(texts[name], ' *')} */\nint x;\n", name
    for name in ("Apache-2.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"):
        files |= {f"{name}/LICENSE": (texts[name], name), f"{name}/below/it.txt": ("text", name)}
    affero = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("other kinds of works.", "other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.")
    files["agpl/COPYING"] = affero, "AGPL-3.0"
    found = _rows(licenses.scan(spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")), "path")
    assert {path: row.license for path, row in found.items()} == {path: name for path, (_, name) in files.items()}


def test_empty_tables(spark):
    none = _documents(spark, ["x"]).where("false")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labelled = spark.createDataFrame([], "text string, toxic int")
    for empty in (
        minhash.near_duplicates(none), substring_dedup.remove_repeats(none), suffix_dedup.remove_repeats(none), byte_bpe.encode(none, ranks),
        personal_data.find_personal_data(none), decontamination.contaminated(none, benchmark), toxicity.score(none, toxicity.fit(labelled)),
        embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        licenses.scan(spark.createDataFrame([], "path string, text string")),
    ):
        assert empty.count() == 0
